"""Detect personal data by bootstrapping from context patterns (Agichtein and Gravano 2000).

Addresses and numbers that pass format validation are used as seeds. The words around each mention of a
seed or candidate form context patterns, giving a bipartite graph of patterns and distinct values. Each
iteration scores patterns by the values they match, then candidates by the high-confidence patterns that
match them. Discovered values act as seeds in the next iteration, with decaying confidence.

Texts are scanned once. Value-pattern edges are deduplicated, so duplicated text adds no evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, length
from pyspark.sql.pandas.types import from_arrow_schema

from hearsay.functions.columns import sql
from hearsay.llm.arrays import rebatch_by_size
from hearsay.llm.corpus import Materializer, materialise, valid_utf8_text, workspace
from hearsay.llm.identifiers import (
    DECOY,
    IDENTIFIER_KINDS,
    MIN_CANDIDATE_CHARS,
    TRIGGER_PATTERN,
    KnownValueFilter,
    find_candidate_spans,
    find_validated_spans,
    extract_context_patterns,
    value_slot,
)
from hearsay.operators.skew import SaltedJoin, salted_lookup

# Fallback kind for a discovered value whose patterns have no dominant kind.
MIXED_KIND = "identifier"
_MENTION_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "value": pa.string()}
    | {"patterns": pa.list_(pa.string())}
)
_SCAN_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "mentions": pa.list_(_MENTION_TYPE),
        "guesses": pa.list_(_MENTION_TYPE),
    }
)


@dataclass(frozen=True)
class BootstrapConfig:
    # Minimum confidence for patterns and discovered values, and minimum number of known values per pattern.
    min_confidence: float = 0.7
    min_support: int = 3
    # Weight of an unlabelled value as negative evidence for a pattern. A decoy has weight 1.
    unknown_weight: float = 0.25
    # Per-iteration multiplier on the confidence of discovered values. Also bounds the number of iterations.
    decay: float = 0.9

    def __post_init__(self):
        if not (0 < self.decay < 1 and 0 < self.min_confidence <= 1):
            raise ValueError("the decay and the confidence must lie between 0 and 1")


def _find_mentions(
    text: str, value_filter: KnownValueFilter
) -> tuple[list[tuple], list[tuple]]:
    """Return the seed and candidate mentions in `text`, and any other spans that may match a known value."""
    spans = list(find_validated_spans(text))
    spans += find_candidate_spans(
        text, spans, min(value_filter.shortest, MIN_CANDIDATE_CHARS)
    )
    seen_offsets = {span[1:] for span in spans}
    possible_matches = [
        span for span in value_filter.spans(text) if span[1:] not in seen_offsets
    ]
    mentions = [
        (*span, text[span[1] : span[2]], extract_context_patterns(text, *span[1:]))
        for span in spans + possible_matches
    ]
    return mentions[: len(spans)], mentions[len(spans) :]


def _scan_documents(documents: DataFrame, value_filter: KnownValueFilter) -> DataFrame:
    """Run `_find_mentions` on each row, hashing values and patterns so no personal data reaches scratch storage."""
    broadcast_filter = documents.sparkSession.sparkContext.broadcast(value_filter)
    trigger_regex = "." if value_filter.lengths else TRIGGER_PATTERN

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            flagged_texts = zip(
                batch["text"],
                pc.match_substring_regex(batch["text"], trigger_regex).to_pylist(),
            )
            results = [
                (
                    _find_mentions(text.as_py(), broadcast_filter.value)
                    if has_trigger
                    else ([], [])
                )
                for text, has_trigger in flagged_texts
            ]
            columns = (
                pa.array(column, pa.list_(_MENTION_TYPE)) for column in zip(*results)
            )
            yield pa.record_batch(
                [batch["doc_id"], *columns], schema=_SCAN_RESULT_SCHEMA
            )

    hash_mentions_sql = """transform({}, m -> struct(m.kind, m.start, m.end, xxhash64(m.value) AS value,
                                          transform(m.patterns, pattern -> xxhash64(pattern)) AS patterns))""".format
    texts = documents.select(col("doc_id").cast("bigint"), valid_utf8_text())
    columns = sql(
        mentions=hash_mentions_sql("mentions"),
        guesses=hash_mentions_sql("guesses"),
        row_id="monotonically_increasing_id()",
    )
    return texts.mapInArrow(
        scan_batches, from_arrow_schema(_SCAN_RESULT_SCHEMA)
    ).select("doc_id", *columns)


def _build_value_filter(known_values: DataFrame) -> KnownValueFilter:
    @arrow_udf("int")
    def compute_slots(values: pa.Array) -> pa.Array:
        return pa.array(map(value_slot, values.to_pylist()), pa.int32())

    slot_lengths = known_values.select(
        compute_slots("value").alias("slot"), length("value").alias("size")
    ).dropna()
    length_aggs = sql(
        lengths="bit_or(shiftleft(1L, size))", shortest="min(size)", longest="max(size)"
    )
    slots, length_masks, min_lengths, max_lengths = (
        slot_lengths.groupBy("slot").agg(*length_aggs).toArrow().to_pydict().values()
    )
    return (
        KnownValueFilter(
            dict(zip(slots, length_masks)), min(min_lengths), max(max_lengths)
        )
        if slots
        else KnownValueFilter()
    )


def _dominant_kind_sql(weight_col: str) -> str:
    """Build a SQL aggregate for the kind with at least two thirds of a group's weight, defaulting to `MIXED_KIND`."""
    return f"if(3 * max({weight_col}) >= 2 * sum({weight_col}) - 1e-9, max_by(kind, {weight_col}), '{MIXED_KIND}')"


def _select_confident_patterns(
    labelled_edges: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Return confident patterns with their `kind` and `confidence`. A negative pseudocount penalises rare ones."""
    negative_weight_sql = f"count_if(kind = '{DECOY}') + {settings.unknown_weight}D * count_if(kind IS NULL)"
    kind_aggs = sql(
        mass="coalesce(sum(confidence), 0)",
        support="count_if(confidence > 0)",
        against=negative_weight_sql,
    )
    pattern_aggs = sql(
        kind=_dominant_kind_sql("mass"),
        confidence="round(sum(mass) / (sum(mass) + sum(against) + 1), 9)",
        support="sum(support)",
    )
    scored_patterns = (
        labelled_edges.groupBy("pattern", "kind")
        .agg(*kind_aggs)
        .groupBy("pattern")
        .agg(*pattern_aggs)
    )
    return scored_patterns.where(
        f"support >= {settings.min_support} AND confidence >= {settings.min_confidence}D"
    )


def _expand_seeds(
    mentions: DataFrame,
    seeds: DataFrame,
    settings: BootstrapConfig,
    materializer: Materializer,
) -> DataFrame:
    """Return `seeds` plus each `value` discovered through shared patterns, with its `kind` and `confidence`."""
    edges = materializer(
        mentions.selectExpr("value", "explode(patterns) AS pattern").distinct()
    )
    num_edges = edges.count()
    value_join = SaltedJoin.of(edges, "value", num_edges)
    pattern_join = SaltedJoin.of(edges, "pattern", num_edges)
    labelled_values = materializer(seeds)
    decay_factor = settings.decay
    while decay_factor > settings.min_confidence:
        labelled_edges = value_join.look_up(edges, labelled_values)
        unlabelled_edges = labelled_edges.where("kind IS NULL").select(
            "value", "pattern"
        )
        votes = pattern_join.look_up(
            unlabelled_edges, _select_confident_patterns(labelled_edges, settings)
        ).where("kind IS NOT NULL")
        new_values = materializer(
            votes.groupBy("value", "kind")
            .agg(*sql(evidence="-sum(log1p(-least(confidence, 1 - 1e-9)))"))
            .groupBy("value")
            .agg(
                *sql(
                    kind=_dominant_kind_sql("evidence"),
                    confidence=f"round({decay_factor}D * -expm1(-sum(evidence)), 9)",
                )
            )
            .where(f"confidence >= {settings.min_confidence}D")
        )
        if new_values.isEmpty():
            break
        labelled_values = labelled_values.union(new_values)
        decay_factor = decay_factor * settings.decay
    return labelled_values


def _sort_spans(spans_sql: str) -> Column:
    """Sort spans by kind (`IDENTIFIER_KINDS` order first, other kinds alphabetically), then by start offset."""
    kinds_sql = ", ".join(f"'{kind}'" for kind in reversed(IDENTIFIER_KINDS))
    ranked_sql = f"transform({spans_sql}, span -> struct(-array_position(array({kinds_sql}), span.kind) AS rank, span AS span))"
    return expr(f"sort_array({ranked_sql}).span")


def find_personal_data(
    documents: DataFrame,
    known_values: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Detect personal data and return one row per document with its `doc_id` and `spans`.

    Each span has a `kind`, a `start` and an exclusive `end` in code points, a `confidence`, and `by_form`,
    which is true if format validation alone identified it. `known_values` optionally supplies extra seeds as
    `kind` and `value`, such as customer numbers or user names. These match anywhere, regardless of format,
    except inside a longer word. Entries with a null or leading whitespace are ignored, and a value with several
    kinds gets the alphabetically first one. Seed spans may overlap.

    A discovered value must contain a digit, an at sign or an underscore, so plain words never qualify. Its
    minimum length is seven characters, or the length of the shortest known value if that is less. Null and
    empty texts have no spans, and texts are never truncated. Duplicate rows and rows with null ids each
    produce an output row. Empty input gives an empty result.
    """
    known_df = (
        None if known_values is None else known_values.select("value", "kind").dropna()
    )
    with workspace(documents.sparkSession) as materializer:
        scanned = materializer(
            _scan_documents(
                documents,
                (
                    KnownValueFilter()
                    if known_df is None
                    else _build_value_filter(known_df)
                ),
            )
        )
        mentions = scanned.selectExpr("row_id", "inline(mentions)")
        seeds = mentions.select("value", "kind").dropna()
        if known_df is not None:
            known_df = known_df.groupBy(*sql(value="xxhash64(value)")).agg(
                *sql(known_kind="min(kind)")
            )
            possible_matches = salted_lookup(
                scanned.selectExpr("row_id", "inline(guesses)"), known_df, "value"
            )
            mentions = mentions.unionByName(
                materializer(
                    possible_matches.where("known_kind IS NOT NULL").drop("known_kind")
                )
            )
            seeds = seeds.union(known_df)
        non_decoy_kind_sql = f"min(nullif(kind, '{DECOY}'))"
        seeds = seeds.groupBy("value").agg(
            *sql(
                kind=f"coalesce({non_decoy_kind_sql}, '{DECOY}')",
                confidence=f"if({non_decoy_kind_sql} IS NULL, 0D, 1D)",
            )
        )
        personal_values = _expand_seeds(mentions, seeds, settings, materializer).where(
            "confidence > 0"
        )

        candidates = mentions.where("kind IS NULL").select(
            "value", "row_id", "start", "end"
        )
        matched_spans = (
            salted_lookup(candidates, personal_values, "value")
            .where("kind IS NOT NULL")
            .groupBy("row_id")
            .agg(
                *sql(
                    added="collect_list(struct(kind, start, end, confidence, false AS by_form))"
                )
            )
        )
        validated_spans_sql = f"""transform(filter(mentions, m -> m.kind != '{DECOY}'),
                               m -> struct(m.kind, m.start, m.end, 1D AS confidence, true AS by_form))"""
        spans = _sort_spans(f"concat({validated_spans_sql}, coalesce(added, array()))")
        return materialise(
            scanned.join(matched_spans, "row_id", "left").select(
                "doc_id", spans.alias("spans")
            )
        )
