"""Tests for personal data detection. All addresses, numbers and names are synthetic."""

import math
import random
import re
import time
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearsay.llm.identifiers import (
    DECOY,
    find_candidate_spans,
    find_validated_spans,
    extract_context_patterns,
)
from hearsay.llm.personal_data import find_personal_data
from tests.llm.texts import make_documents_df, make_edge_case_rows
from tests.support.tables import frame, collect_tuples

TEXT_FRAGMENTS = [
    *"ab@.-+ ()_é\n09٣",
    "1.2",
    "255",
    "256",
    "4111 1111 1111 1111",
    "4111",
    "+1 (555) 010-",
    "x@y.z",
]


def reference_spans(text: str) -> list[tuple]:
    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def is_valid_card(value):
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = (
        (kind, match, is_valid)
        for kind, (regex, is_valid) in detectors.items()
        for match in re.finditer(regex, text)
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


@settings(max_examples=2_000, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_validated_spans_match_reference_regexes(text):
    assert [
        span for span in find_validated_spans(text) if span[0] != DECOY
    ] == reference_spans(text)


def test_long_runs_take_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "1.", "a@", "+1", "1 ", "(1", "a.", "_", "@a-"):
        text = fragment * 100_000
        list(find_candidate_spans(text, list(find_validated_spans(text))))
    assert time.process_time() - start_time < 20


def detect_spans_by_text(spark, texts, **options) -> dict[str, list[tuple]]:
    spans_df = find_personal_data(
        make_documents_df(spark, list(enumerate(texts))), **options
    )
    return {
        texts[doc_id]: [
            (span["kind"], texts[doc_id][span["start"] : span["end"]], span["by_form"])
            for span in spans
        ]
        for doc_id, spans in collect_tuples(spans_df)
    }


def test_bootstraps_unseen_identifiers_from_seed_contexts(spark):
    seeds = [f"Please ring us on +1 555 010 01{i:02d}" for i in range(12)]
    seeds += [f"Write to user{i}@example.org" for i in range(12)]
    local_numbers = [f"555-02{i:02d}" for i in range(6)]
    first_iteration = [f"Please ring us on {number}" for number in local_numbers] + [
        "Write to kim [at] example.org"
    ]
    second_iteration = [
        f"Front desk: {number}" for number in [*local_numbers, "555/0999"]
    ]
    negatives = [
        "Released in 2024-01-15",
        "Please ring us on weekdays",
        "Please ring us on 4111 1111 1111 1112",
    ]
    duplicated_context = ["Our office is 10.0.0.1"] * 50 + ["Our office is building_7"]

    spans_by_text = detect_spans_by_text(
        spark,
        seeds + first_iteration + second_iteration + negatives + duplicated_context,
    )

    assert spans_by_text[seeds[0]] == [("phone", "+1 555 010 0100", True)]
    assert spans_by_text[first_iteration[0]] == [("phone", "555-0200", False)]
    assert spans_by_text[first_iteration[-1]] == [
        ("email", "kim [at] example.org", False)
    ]
    assert spans_by_text[second_iteration[-1]] == [("phone", "555/0999", False)]
    assert not any(spans_by_text[text] for text in [*negatives, duplicated_context[-1]])


def test_known_values_seed_custom_identifier_kind(spark):
    texts = [f"é 1.2.3.4 customer number CU-{i}0000\nfrom a@b.cd" for i in range(6)]
    known_rows = [("customer", f"CU-{i}0000") for i in range(5)] + [
        (None, "x"),
        ("customer", None),
    ]
    spans_by_text = detect_spans_by_text(
        spark, texts, known_values=frame(spark, "kind string, value string", known_rows)
    )
    assert spans_by_text[texts[5]] == [
        ("email", "a@b.cd", True),
        ("ip", "1.2.3.4", True),
        ("customer", "CU-50000", False),
    ]


def test_detects_known_values_regardless_of_format(spark):
    values = [
        "AB1234",
        "AB1235",
        "AB1236",
        "AB1237",
        "alicesmith",
        "Zoë van Dam",
        "#7",
        "x" * 64,
        "CU-000001",
    ]
    texts = [
        f"our customer {value}, thanks"
        for value in [*values, "AB9999", "alicesmiths", "Zoë van Dyk"]
    ]
    known_df = frame(
        spark,
        "kind string, value string",
        [("customer", value) for value in [*values, "", " "]],
    )
    spans_by_text = detect_spans_by_text(spark, texts, known_values=known_df)
    assert list(map(spans_by_text.get, texts)) == [
        [("customer", value, False)] for value in [*values, "AB9999"]
    ] + [[], []]


def reference_bootstrap(texts) -> dict[str, float]:
    """Return the confidence of each value discovered by bootstrapping with the default settings."""
    values_by_pattern, known, discovered = defaultdict(set), {}, {}
    for text in texts:
        spans = list(find_validated_spans(text))
        for kind, start, end in [*spans, *find_candidate_spans(text, spans)]:
            known |= {text[start:end]: float(kind != DECOY)} if kind else {}
            for pattern in extract_context_patterns(text, start, end):
                values_by_pattern[pattern].add(text[start:end])
    for decay in (0.9, 0.81, 0.729):
        error_probs = defaultdict(list)
        for values in values_by_pattern.values():
            scores = [known.get(value) for value in values]
            positive_weight = sum(filter(None, scores))
            confidence = positive_weight / (
                positive_weight + scores.count(0) + 0.25 * scores.count(None) + 1
            )
            if sum(map(bool, scores)) >= 3 and confidence >= 0.7:
                for value in values - known.keys():
                    error_probs[value].append(1 - confidence)
        candidate_scores = {
            value: decay * (1 - math.prod(probs))
            for value, probs in error_probs.items()
        }
        discovered |= {
            value: confidence
            for value, confidence in candidate_scores.items()
            if confidence >= 0.7
        }
        known |= discovered
    return discovered


def test_confidence_scores_match_reference_bootstrap(spark):
    rng = random.Random(3)
    words = [consonant + vowel for consonant in "bdfgk" for vowel in "aeiou"]
    values = [f"user{i}@example.org" for i in range(25)] + [
        f"handle_{i}" for i in range(30)
    ]
    values += ["300.1.1.1", "300.1.1.2"]
    texts = [
        f"{rng.choice(words)} {rng.choice(values)} {rng.choice(words)}"
        for _ in range(170)
    ]

    results = collect_tuples(
        find_personal_data(make_documents_df(spark, list(enumerate(texts))))
    )

    spans = [
        (texts[doc_id], span)
        for doc_id, spans in results
        for span in spans
        if not span["by_form"]
    ]
    expected = reference_bootstrap(texts)
    assert min(expected.values()) < 0.81 < max(expected.values())
    assert {
        text[span["start"] : span["end"]]: span["confidence"] for text, span in spans
    } == pytest.approx(expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = make_edge_case_rows() + [(None, "😀 a@b.cd")] * 2
    results = collect_tuples(find_personal_data(make_documents_df(spark, rows)))
    assert len(results) == len(rows)
    assert [
        (doc_id, spans[0]["start"], spans[0]["end"])
        for doc_id, spans in results
        if spans
    ] == [(None, 2, 8)] * 2
    assert find_personal_data(make_documents_df(spark, [])).isEmpty()
