"""Helpers for building small test corpora. All text is synthetic."""

import random

import duckdb

from tests.support.tables import frame, collect_tuples

DOC_SCHEMA = "doc_id bigint, text string"
VOCABULARY = [
    first + second + third
    for first in "bdfgklmnpr"
    for second in "aeiouéü"
    for third in "lmnrstxz"
]
# Names that collide with the operators' internal columns, plus two that need backtick quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "line",
    "lines",
    "removed",
    "tokens",
    "found",
    "kept",
    "position",
    "arc",
    "a.b",
    "c d",
)


def make_random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=num_words))


def mutate_text(rng: random.Random, text: str, num_changes: int) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_changes):
        words[i] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows(first_id: int = 10_000) -> list[tuple]:
    """Return rows covering nulls, blank and very long texts, duplicate rows and a duplicate ID."""
    rng = random.Random(first_id)
    duplicate_text = make_random_text(rng, 60)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Ünï cödé x \x00 😀\r\nend\n",
        "w" * 70_000,
        make_random_text(rng, 30_000),
    ]
    return [
        *enumerate(texts, first_id),
        *[(first_id + 20, duplicate_text)] * 2,
        *(
            (doc_id, make_random_text(rng, 55))
            for doc_id in (first_id + 21, first_id + 21, None, None)
        ),
        (None, None),
    ]


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def make_documents_df(spark, rows):
    """Build a multi-partition DataFrame from `DOC_SCHEMA` rows, adding each of `CONFLICTING_COLUMNS` with the value 7."""
    return (
        frame(spark, DOC_SCHEMA, rows)
        .selectExpr("*", *(f"7 AS `{name}`" for name in CONFLICTING_COLUMNS))
        .repartition(3)
    )


def with_extra_columns(rows) -> list[tuple]:
    """Append the constant column values that `make_documents_df` adds, to build the expected output of a filter."""
    return [(*row, *[7] * len(CONFLICTING_COLUMNS)) for row in rows]


def run_reference_sql(query: str, tables_dir) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the corpus tables in `tables_dir` and return the column names and rows."""
    with duckdb.connect() as conn:
        for table in ("documents", "pages", "conversations", "embeddings"):
            conn.read_parquet(f"{tables_dir}/{table}.parquet").create_view(table)
        result = conn.sql(query).to_arrow_table()
    return result.column_names, collect_tuples(result)
