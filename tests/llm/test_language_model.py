import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hearsay.llm import language_model
from hearsay.llm.language_model import LanguageModel
from hearsay.llm.maxent import ClassTree, FeatureCounts, ModelShape, Softmax
from hearsay.llm.words import ROLLING_HASH_MULTIPLIER, mix64
from tests.llm.texts import (
    VOCABULARY,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
)
from tests.support.tables import assert_rows_equal, collect_tuples

SMALL_SHAPE = ModelShape(choices=4, levels=3, table_bits=12)


@pytest.fixture
def softmax():
    rng = np.random.default_rng(1)
    weights = rng.normal(size=SMALL_SHAPE.table().shape).astype(np.float32)
    tree = ClassTree.grow(
        np.ones(SMALL_SHAPE.symbols, int),
        rng.uniform(1, 9, SMALL_SHAPE.symbols),
        SMALL_SHAPE.choices,
    )
    return Softmax(SMALL_SHAPE, tree, weights)


def test_expected_path_length_is_close_to_entropy():
    probs = 1 / np.arange(1, 5_001)
    probs /= probs.sum()
    leaves, _, _ = ClassTree.grow(np.ones(len(probs), int), probs, 16).paths(
        np.arange(len(probs)), 0
    )
    assert 0 <= probs[leaves].sum() + probs @ np.log2(probs) / 4 < 0.2


def test_next_token_probabilities_sum_to_one(softmax):
    symbols = np.array(
        [(5, 60, 17, last) for last in range(SMALL_SHAPE.symbols)]
    ).ravel()
    log_probs = softmax.log10_chances(
        symbols, np.arange(0, len(symbols) + 1, 4)
    ).reshape(-1, 4)
    assert (10 ** log_probs[:, 3]).sum() == pytest.approx(1, abs=1e-5)
    assert np.ptp(log_probs[:, :3], axis=0).max() < 1e-6


def test_observed_minus_expected_counts_match_log_likelihood_gradient(softmax):
    symbols = np.random.default_rng(2).integers(0, 8, 200)
    offsets = np.array([0, 120, 200])
    counts = FeatureCounts(SMALL_SHAPE)
    softmax.add_counts(counts, symbols, offsets)
    observed = counts.observed.ravel()
    expected = counts.expected().ravel()
    for weight_idx in np.argsort(-expected)[:5]:
        log_likelihoods = []
        for delta in (0.02, -0.04, 0.02):
            softmax.weights.ravel()[weight_idx] += delta
            log_likelihoods.append(
                softmax.log10_chances(symbols, offsets).sum() * math.log(10)
            )
        assert (log_likelihoods[0] - log_likelihoods[1]) / 0.04 == pytest.approx(
            observed[weight_idx] - expected[weight_idx], abs=0.01
        )


def test_counts_are_exact_for_frequent_and_infrequent_words(spark, monkeypatch):
    monkeypatch.setattr(language_model, "MAX_FREQUENT_WORDS", 600)
    rng = random.Random(14)
    train_rows = [
        (doc_id, make_random_text(rng, 40).title()) for doc_id in range(50)
    ] + make_edge_case_rows()
    rows = [*train_rows, (99, "never seen ÜNÏ Ünï ONE")]

    def tokenize(text):
        return [*(text or "").encode().lower().split(), "end"]

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(math.log10((count + 0.5) / smoothed_total) for count in token_counts),
        )
        for doc_id, token_counts in (
            (doc_id, [counts[token] for token in tokenize(text)])
            for doc_id, text in rows
        )
    ]
    model = LanguageModel.train(
        make_documents_df(spark, train_rows), SMALL_SHAPE, steps=1
    )
    scores_df = model.score(make_documents_df(spark, rows))

    assert (
        0 < len(model.frequent) < model.distinct_tokens == len(counts)
        and model.train_tokens == counts.total()
    )
    assert_rows_equal(scores_df.drop("score"), expected)
    assert all(
        -math.inf < score < 0 for [score] in collect_tuples(scores_df.select("score"))
    )


def test_learns_word_order_and_skip_grams_regardless_of_partitioning(spark):
    """Each key determines the word two positions later, which only skip-gram features can capture."""
    rng = random.Random(15)

    def make_sentence():
        return " ".join(
            f"key{i} {rng.choice(VOCABULARY)} value{i}"
            for i in rng.choices(range(8), k=20)
        )

    train_rows = [(doc_id, make_sentence()) for doc_id in range(300)]
    held_out = [make_sentence() for _ in range(20)]
    shuffled = [" ".join(rng.sample(text.split(), 60)) for text in held_out]
    model = LanguageModel.train(
        make_documents_df(spark, train_rows), SMALL_SHAPE, steps=3
    )

    scores = sorted(
        collect_tuples(
            model.score(make_documents_df(spark, list(enumerate(held_out + shuffled))))
        )
    )
    assert all(
        score > unigram_score + 0.25 * n_tokens
        for _, n_tokens, _, unigram_score, score in scores[:20]
    )
    assert all(score < unigram_score for *_, unigram_score, score in scores[20:])
    retrained_model = LanguageModel.train(
        make_documents_df(spark, train_rows[::-1]).coalesce(1), SMALL_SHAPE, steps=3
    )
    assert np.allclose(model.weights.load(), retrained_model.weights.load(), atol=1e-4)


def test_distinguishes_words_with_same_suffix_as_context_and_target(spark):
    """The filler words and the end token use up all dedicated symbols, and the remaining words share one suffix."""
    fillers = " ".join(VOCABULARY[: SMALL_SHAPE.symbols * 3 // 4 - 1])
    texts = [fillers] * 50 + [f"key{i}zz value{i}zz" for i in range(20)] * 40
    model = LanguageModel.train(
        make_documents_df(spark, list(enumerate(texts))), SMALL_SHAPE, steps=1
    )

    test_texts = ["key1zz value1zz", "key1zz value2zz", "key2zz value1zz"]
    scores_df = model.score(
        make_documents_df(spark, list(enumerate(test_texts)))
    ).select("doc_id", "score")
    matched_score, *mismatched_scores = (
        score for _, score in sorted(collect_tuples(scores_df))
    )
    assert matched_score > max(mismatched_scores) + 0.2

    [suffix_symbol] = np.flatnonzero(np.diff(model.tree.first_leaves) > 1)
    leaves = [
        *((symbol, 0) for symbol in range(SMALL_SHAPE.symbols)),
        *((suffix_symbol, leaf_offset) for leaf_offset in range(1, 41)),
    ]
    symbols, leaf_offsets = np.array(leaves).T
    softmax = Softmax(SMALL_SHAPE, model.tree, model.weights.load())
    log_probs = softmax.log10_chances(
        symbols, np.arange(len(leaves) + 1), places=leaf_offsets
    )
    assert (10**log_probs).sum() == pytest.approx(1, abs=1e-5)


def reference_score(model: LanguageModel, text: str | None) -> float:
    """Compute the log10 probability of `text` from the model's definition, one token and one softmax at a time."""
    shape = model.shape
    weights = model.weights.load()
    infrequent_counts = dict(collect_tuples(model.infrequent))
    tokens = language_model._TokenBlock(pa.array([text], pa.string()), shape)
    tree = model.tree
    n_suffixes = shape.symbols // 4
    symbols, words, log_prob = [-1] * 3, [-1] * 3, 0.0

    def hash_feature(feature_idx: int, context: list[int]) -> int:
        rolling_hash = feature_idx + 1
        for value in context:
            rolling_hash = (rolling_hash * int(ROLLING_HASH_MULTIPLIER) + value) % 2**64
        return (
            int(mix64(np.array([rolling_hash], np.uint64))[0]) >> 64 - shape.table_bits
        )

    for word, suffix_symbol in zip(tokens.words.tolist(), tokens.endings.tolist()):
        rank = int(model.frequent.index.get_indexer([word])[0])
        symbol = (
            n_suffixes + rank
            if 0 <= rank < shape.symbols - n_suffixes
            else suffix_symbol
        )
        feature_rows = []
        for feature_idx, feature in enumerate(shape.features):
            symbol_context, word_context = (
                [history[-lag] for lag in feature] for history in (symbols, words)
            )
            feature_rows += [hash_feature(feature_idx, symbol_context)] + [
                hash_feature(feature_idx, word_context)
            ] * (word_context != symbol_context)
        cell = tree.leaf_cells[tree.first_leaves[symbol] + model.places[rank]]
        while cell >= 0:
            node, branch = divmod(cell, shape.choices)
            unnormalized_probs = tree.priors[node] * np.exp(
                sum(
                    weights[(row + node) % len(weights)].astype(float)
                    for row in feature_rows
                )
            )
            log_prob = log_prob + math.log10(
                unnormalized_probs[branch] / unnormalized_probs.sum()
            )
            cell = tree.class_cells[node]
        if rank < 0:
            log_prob += math.log10(
                (infrequent_counts.get(word, 0) + 0.5) / model.masses[symbol]
            )
        symbols.append(symbol)
        words.append(
            symbol if symbol >= n_suffixes else (word % 2**32 | 1) << 16 | symbol
        )
    return log_prob


def test_scores_match_per_token_reference_implementation(spark, monkeypatch):
    monkeypatch.setattr(language_model, "MAX_FREQUENT_WORDS", 600)
    rng = random.Random(16)
    train_rows = [(doc_id, make_random_text(rng, 40)) for doc_id in range(50)]
    rows = [
        train_rows[0],
        (97, None),
        (98, "never seen"),
        (99, make_random_text(rng, 200)),
    ]
    model = LanguageModel.train(
        make_documents_df(spark, train_rows), SMALL_SHAPE, steps=2
    )

    scores = dict(
        collect_tuples(
            model.score(make_documents_df(spark, rows)).select("doc_id", "score")
        )
    )

    assert model.places.any() and not model.infrequent.isEmpty()
    assert scores == pytest.approx(
        {doc_id: reference_score(model, text) for doc_id, text in rows}, rel=1e-6
    )


def test_empty_input(spark):
    model = LanguageModel.train(make_documents_df(spark, []), SMALL_SHAPE, steps=1)
    assert model.score(make_documents_df(spark, [])).isEmpty()
    assert_rows_equal(
        model.score(make_documents_df(spark, [(1, "a")])).drop("score"),
        [(1, 2, 0, 0.0)],
    )
