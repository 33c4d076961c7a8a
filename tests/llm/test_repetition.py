import random
from collections import Counter, defaultdict

from hearsay.llm.repetition import (
    RepetitionThresholds,
    drop_repetitive,
    evaluate_repetition,
)
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    with_extra_columns,
    split_words,
)
from tests.support.tables import assert_rows_equal


def reference_repetition_stats(
    text: str | None, thresholds: RepetitionThresholds
) -> tuple:
    words = split_words(text)
    num_chars = sum(map(len, words))

    def find_repeated_ngrams(n):
        spans_by_ngram = defaultdict(list)
        for i in range(len(words) - n + 1):
            spans_by_ngram[tuple(words[i : i + n])].append(range(i, i + n))
        return [spans for spans in spans_by_ngram.values() if len(spans) > 1]

    def count_covered_chars(spans):
        return sum(len(words[i]) for i in set().union(*spans))

    line_counts = Counter(
        line for line in (text or "").split("\n") if split_words(line)
    )
    dup_lines = line_counts.total() - len(line_counts)
    repeated_chars = [
        sum(
            (count - 1) * sum(map(len, split_words(line)))
            for line, count in line_counts.items()
        ),
        *(
            max(
                (count_covered_chars(spans[1:]) for spans in find_repeated_ngrams(n)),
                default=0,
            )
            for n in thresholds.top_ngrams
        ),
        *(
            count_covered_chars(
                span for spans in find_repeated_ngrams(n) for span in spans[1:]
            )
            for n in thresholds.ngrams
        ),
    ]
    ratios = [
        dup_lines / max(line_counts.total(), 1),
        *(count / max(num_chars, 1) for count in repeated_chars),
    ]
    repeat_words = len(
        set().union(*(span for spans in find_repeated_ngrams(3) for span in spans))
    )
    failed = len(
        words
    ) < thresholds.min_words or 100 * repeat_words > thresholds.repeat_percent * len(
        words
    )
    within_limits = all(
        ratio <= limit
        for ratio, limit in zip(ratios, thresholds.limits().values(), strict=True)
    )
    passes_filter = not failed and (
        within_limits or max(repeated_chars) < thresholds.min_repeated_chars
    )
    return (
        len(words),
        num_chars,
        sum(map((text or "").count, "#*$%&|<>")),
        dup_lines,
        repeat_words,
        failed,
        passes_filter,
        *ratios,
    )


def test_repetition_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "bé",
        "c#",
        "a b",
        "<x>",
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\r\n",
        "longerthaneightbytes",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(300)))) for i in range(150)
    ] + make_edge_case_rows()
    rows += [
        (
            200 + size,
            f"{make_random_text(rng, 80)} ".join(
                [f"{make_random_text(rng, size)}\n"] * 2
            ),
        )
        for size in range(1, 30)
    ]
    thresholds = RepetitionThresholds(min_words=20, min_repeated_chars=10)
    expected = [
        (doc_id, *reference_repetition_stats(text, thresholds)) for doc_id, text in rows
    ]
    assert {row[6:8] for row in expected} == {
        (True, False),
        (False, False),
        (False, True),
    }
    assert_rows_equal(
        evaluate_repetition(make_documents_df(spark, rows), thresholds), expected
    )


def test_drops_documents_with_repeated_passages_but_allows_repeated_headers(spark):
    rng = random.Random(2)
    passage = make_random_text(rng, 80)
    header = make_random_text(rng, 9)
    clean_rows = [
        (1, make_random_text(rng, 50)),
        *[(2, f"{header}\n{make_random_text(rng, 60)}\n{header}")] * 2,
        (None, make_random_text(rng, 99)),
    ]
    rejected_rows = [
        (3, f"{passage} {make_random_text(rng, 300)} {passage}"),
        (4, make_random_text(rng, 49)),
        (5, None),
        (6, "ha " * 90),
    ]
    assert_rows_equal(
        drop_repetitive(make_documents_df(spark, clean_rows + rejected_rows)),
        with_extra_columns(clean_rows),
    )


def test_handles_empty_input(spark):
    assert (
        evaluate_repetition(make_documents_df(spark, [])).isEmpty()
        and drop_repetitive(make_documents_df(spark, [])).isEmpty()
    )
