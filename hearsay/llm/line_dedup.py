"""Remove near-duplicate lines from a corpus with an exact set-similarity join.

Each line is treated as a set of words. With the words ordered by rarity, two similar sets must share one of
their first few, so only these prefixes are joined (Xiao et al. 2008). Length, positional and bitmap
filters (Sandes et al. 2017) run inside the join, and the remaining pairs are verified on the actual words.
The filters have no false negatives. Everything is a Spark SQL expression.

One earlier match is enough to drop a line, so the pairs within a cluster of near-duplicates are never
enumerated: a semi join finds the lines that have any candidate, and these are then compared within
growing neighbourhoods until they find a match or run out of candidates.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, length, lit, struct, xxhash64

from hearsay.functions.columns import evaluate_once, sql
from hearsay.llm.corpus import (
    Materializer,
    document_key,
    to_keyed_rows,
    materialise,
    workspace,
)
from hearsay.operators.lookups import prefilter_for_join
from hearsay.operators.skew import SaltedJoin, OrderedGroups, group_aggregate
from hearsay.runtime import brief_checkpoint, get_parallelism, with_session_conf

# Number of hash slots for counting word frequencies. Every task receives four bytes per slot.
RARITY_SLOTS = 1 << 20
# A counting task shuffles up to one row per slot, so several partitions are coalesced into each task.
PARTS_PER_COUNT = 8
INITIAL_NEIGHBOURHOOD_SIZE = 4
NEIGHBOURHOOD_GROWTH_FACTOR = 32
LANE_SEATS = 1024
# For each 64-bit word of a set's bitmap: the hash mask that selects its tokens, and the minimum set size that uses it.
_BITMAPS = {
    "bits0": (0, 0),
    "bits1": (64, 56),
    "bits2": (128, 144),
    "bits3": (192, 144),
}
# Keep the table's column order, so that both sides of the self-join have the same plan and reuse one shuffle.
_ENTRY_COLUMNS = ("set_id", "id", "size", *_BITMAPS)
# The tables are mostly hashes, so dictionary encoding doesn't help. The passes reuse their generated code, and a
# join uses a shuffled hash join instead of sorting when AQE finds that all its partitions are small.
_SPARK_CONF = {
    "parquet.enable.dictionary": "false",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "65536",
}
# Size the vectorized fast hash map for aggregation so that it holds all slots.
_COUNTING_SPARK_CONF = {
    "spark.sql.codegen.aggregate.map.vectorized.enable": "true",
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20",
}


@dataclass(frozen=True)
class _JaccardFilters:
    """Builds SQL filters on entries `a` and `b` for a Jaccard threshold of `above / below`, without rounding error."""

    above: int
    below: int

    def prefix_length(self, size: str) -> str:
        return f"int({size} - ({size} * {self.above}L + {self.below - 1}) div {self.below} + 1)"

    def is_early(self) -> str:
        """Return SQL for whether an entry could be the first word shared with a set of equal or larger size."""
        return self.is_enough("size - position", "2 * size")

    def is_enough(self, overlap: str, size_sum: str) -> str:
        return (
            f"({overlap}) * {self.above + self.below}L >= ({size_sum}) * {self.above}L"
        )

    def may_match(self) -> str:
        def hamming_distance(*indices: int) -> str:
            return (
                "bit_count("
                + " ^ ".join(f"a.bits{index} ^ b.bits{index}" for index in indices)
                + ")"
            )

        def within_max_distance(distance: str) -> str:
            return f"({distance}) * {self.above + self.below}D <= double(a.size + b.size) * {self.below - self.above}"

        full_distance = " + ".join(
            [
                hamming_distance(3),
                hamming_distance(1, 3),
                hamming_distance(2, 3),
                hamming_distance(0, 1, 2, 3),
            ]
        )
        wide_bitmap_filter = within_max_distance(
            f"coalesce({full_distance}, {hamming_distance(1)} + {hamming_distance(0, 1)}, 0)"
        )
        length_filter = f"least(a.size, b.size) * {self.below}L >= greatest(a.size, b.size) * {self.above}L"
        positional_filter = self.is_enough(
            "least(a.size - a.position, b.size - b.position)", "a.size + b.size"
        )
        filters_by_cost = (
            within_max_distance(hamming_distance(0)),
            length_filter,
            positional_filter,
            wide_bitmap_filter,
        )
        return " AND ".join(
            [
                "a.token = b.token",
                *filters_by_cost,
                "(a.set_id != b.set_id OR a.id != b.id)",
            ]
        )


def _split_words_sql(line: str) -> str:
    """Return SQL that splits a line into words and possibly empty strings. Splitting on one character avoids a regex."""
    has_other_whitespace = " OR ".join(
        f"contains({line}, char({ord(space)}))" for space in "\t\v\f\r"
    )
    return rf"if({has_other_whitespace}, split({line}, '\\s'), split({line}, ' '))"


def _lines(documents: DataFrame) -> DataFrame:
    """Explode documents into one row per `line`, with a `place` struct that orders the lines of the corpus."""
    numbered_lines = documents.select(document_key().alias("key"), "text").selectExpr(
        "key", r"posexplode(split(text, '\n')) AS (line_no, line)"
    )
    return numbered_lines.selectExpr(
        "struct(key.id, key.fingerprint, line_no) AS place", "line"
    )


def _hash_lines(lines: DataFrame) -> DataFrame:
    """Return each line's `place`, its digest as `high` and `low`, and the 32-bit `hashes` of its distinct words.

    Such short hashes may collide, but that can only make lines look more similar to the filters.
    """
    word_hashes = f"array_remove(array_distinct(transform({_split_words_sql('line')}, word -> xxhash64(word))), xxhash64(''))"
    # With ANSI mode off, the cast truncates to the low bits and runs in generated code.
    return with_session_conf(lines, {"spark.sql.ansi.enabled": "false"}).selectExpr(
        "place",
        "xxhash64(line) AS high",
        "hash(line) AS low",
        f"CAST({word_hashes} AS array<int>) AS hashes",
    )


def _build_frequency_table(hashed_lines: DataFrame) -> DataFrame:
    """Build one array with the log of each slot's corpus-wide line count, shifted left to leave 24 bits for a hash.

    Slot collisions make a word look more common than it is, which adds candidates but never loses matches.
    """
    spark = hashed_lines.sparkSession
    coalesced = hashed_lines.coalesce(
        max(
            spark.sparkContext.defaultParallelism,
            get_parallelism(spark) // PARTS_PER_COUNT,
        )
    )
    slots = coalesced.selectExpr("explode(hashes) AS hash").selectExpr(
        f"hash & {RARITY_SLOTS - 1} AS slot"
    )
    all_slots = spark.range(RARITY_SLOTS, numPartitions=1).selectExpr("int(id)")
    counts = slots.union(all_slots).groupBy("slot").count()
    packed = counts.selectExpr(
        "int(slot * 128 + least(floor(4 * log2(count)), 127)) AS packed"
    )
    rarity_expr = "transform(sort_array(collect_list(packed)), packed -> shiftleft(packed & 127, 24))"
    return with_session_conf(
        packed.select(*sql(rarity=rarity_expr)), _COUNTING_SPARK_CONF
    )


def _build_distinct_sets(
    hashed_lines: DataFrame, rarity: DataFrame, filters: _JaccardFilters
) -> DataFrame:
    """Deduplicate non-blank lines, returning each one's first `place`, its hash as `set_id`, and the filter columns.

    A token packs a word's log frequency above its hash, so sorting tokens puts the rare words first.
    """
    token_expr = f"coalesce(hash & {2**24 - 1} | rarity[hash & {RARITY_SLOTS - 1}], 0)"
    tokens_expr = f"sort_array(transform(hashes, hash -> {token_expr}))"

    def bitmap_sql(mask: int, min_size: int) -> str:
        selected_tokens = (
            f"filter(tokens, token -> token & {mask} = {mask})" if mask else "tokens"
        )
        parity = f"aggregate({selected_tokens}, 0L, (bits, token) -> bits ^ shiftleft(1L, token))"
        return f"if(size >= {min_size}, {parity}, NULL)"

    bitmaps = {name: bitmap_sql(*layout) for name, layout in _BITMAPS.items()}
    set_struct = struct(
        "place",
        "size",
        *sql(**bitmaps, prefix=f"slice(tokens, 1, {filters.prefix_length('size')})"),
    )
    return (
        hashed_lines.withColumn("size", F.size("hashes"))
        .where("size > 0")
        # A lambda can't contain a subquery, so add it as a column. Spark inlines it instead of copying it per row.
        .withColumn("rarity", rarity.scalar())
        .select("place", "size", "high", "low", *sql(tokens=tokens_expr))
        .select("high", "low", set_struct.alias("described"))
        .groupBy("high", "low")
        .agg(*sql(first="min(described)"))
        .selectExpr("xxhash64(first.place) AS set_id", "first.place.id", "first.*")
    )


def _find_candidates(sets: DataFrame, filters: _JaccardFilters) -> DataFrame:
    """Return the prefix entries that pass the filters against any other entry, plus all entries of hot tokens."""
    entries = sets.selectExpr(
        *_ENTRY_COLUMNS, "posexplode(prefix) AS (position, token)"
    )
    is_hot = SaltedJoin.of(entries, "token").count > 1
    hot = entries.where(is_hot)
    non_hot = entries.where(~is_hot)
    is_early = expr(filters.is_early())

    def semi_join(left: DataFrame, right: DataFrame, strategy: str) -> DataFrame:
        return left.alias("a").join(
            right.alias("b").hint(strategy), expr(filters.may_match()), "left_semi"
        )

    # Late entries hold the most common words of the prefixes, and never need to be joined with each other.
    early = non_hot.where(is_early)
    late = semi_join(non_hot.where(~is_early), early, "merge").hint("rebalance")
    return (
        semi_join(early, early, "merge")
        .union(semi_join(early, late, "shuffle_hash"))
        .union(late)
        .union(hot)
    )


def _assign_bucket_positions(suspects: DataFrame) -> DataFrame:
    """Add the size of each candidate entry's token bucket (`crowd`) and its position in that bucket (`seat`).

    Positions derive from `set_id`, so a set has roughly the same neighbours in every bucket. A token that is rare
    among all entries may still account for most of the candidates, so large buckets are counted in slices.
    """
    with_bucket_sizes = OrderedGroups.of(suspects, ["token"], ["set_id"]).scan(
        crowd=group_aggregate(F.sum, lit(1))
    )
    position_expr = f"floor(shiftrightunsigned(set_id, 24) / {2**40}D * crowd)"
    return with_bucket_sizes.rows.select(
        *suspects.columns, "crowd", *sql(seat=position_expr)
    )


def _candidates(
    probes: DataFrame,
    suspects: DataFrame,
    filters: _JaccardFilters,
    met: int,
    circle: int,
) -> DataFrame:
    """Pair each probe with its candidates from the same or an earlier document, within its neighbourhood.

    `circle` is the neighbourhood size, and `met` is the size already searched, whose pairs are skipped. A large
    neighbourhood is split into sub-buckets (`lane`), with the probe replicated to each, to avoid a skewed join key.
    """
    sub_bucket_size = min(circle, LANE_SEATS)
    start = f"(seat - seat % {circle})"
    sub_buckets = f"explode(sequence({start} div {sub_bucket_size}, (least({start} + {circle}, crowd) - 1) div {sub_bucket_size})) AS lane"
    is_new_pair = f"a.seat div {met} != b.seat div {met}" if met else "true"
    condition = expr(
        f"a.lane = b.lane AND b.id <= a.id AND {filters.may_match()} AND {is_new_pair}"
    )
    targets = suspects.where(f"crowd > {met}").selectExpr(
        "*", f"seat div {sub_bucket_size} AS lane"
    )
    pairs = (
        (probes.selectExpr("*", sub_buckets) if met else targets)
        .alias("a")
        .join(targets.alias("b"), condition)
    )
    return pairs.selectExpr(
        "a.set_id AS probe_id", "b.set_id AS other_id", "a.size + b.size AS sizes"
    ).distinct()


def _get_candidate_lines(
    suspects: DataFrame, documents: DataFrame, persist: Materializer
) -> DataFrame:
    """Return the `line` and `place` of each candidate `set_id`. Only documents with a candidate are split again."""
    candidate_ids = persist(suspects.select("set_id", "id").distinct())
    num_candidates = candidate_ids.count()
    keyed_docs = documents.select("doc_id", "text", document_key()["id"].alias("id"))
    keyed_lines = _lines(
        prefilter_for_join(keyed_docs, candidate_ids, num_candidates, ["id"])
    ).withColumn("set_id", xxhash64("place"))
    return persist(
        prefilter_for_join(keyed_lines, candidate_ids, num_candidates, ["set_id"])
        .join(candidate_ids, "set_id", "left_semi")
        .distinct()
    )


def _find_duplicate_positions(
    suspects: DataFrame,
    documents: DataFrame,
    filters: _JaccardFilters,
    persist: Materializer,
) -> DataFrame:
    """Return the `place` of each set that is a near-duplicate of an earlier one."""
    probes = suspects
    num_pending = suspects.count()
    candidate_lines = _get_candidate_lines(suspects, documents, persist)
    other_lines = candidate_lines.select(
        *sql(other_id="set_id", other_place="place", other_line="line")
    )
    overlap = f"size(array_remove(array_intersect({_split_words_sql('line')}, {_split_words_sql('other_line')}), ''))"
    is_match = expr(
        f"set_id = probe_id AND other_place < place AND {filters.is_enough(overlap, 'sizes')}"
    )

    duplicates = candidate_lines.select("place").limit(0)
    searched_size = 0
    neighbourhood_size = INITIAL_NEIGHBOURHOOD_SIZE
    while num_pending:
        pairs = _candidates(
            probes, suspects, filters, searched_size, neighbourhood_size
        ).join(other_lines, "other_id")
        new_duplicates = persist(
            candidate_lines.join(pairs, is_match, "left_semi").select("place")
        )
        duplicates = duplicates.union(new_duplicates)
        probes = persist(
            probes.where(f"crowd > {neighbourhood_size}").join(
                new_duplicates, expr("set_id = xxhash64(place)"), "left_anti"
            )
        )
        prev_pending = num_pending
        num_pending = probes.count()
        searched_size = neighbourhood_size
        neighbourhood_size = neighbourhood_size * max(
            NEIGHBOURHOOD_GROWTH_FACTOR, prev_pending // max(num_pending, 1)
        )
    return duplicates


def find_first_occurrence_lines(
    documents: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Return, per document `key`, the zero-based `line_numbers` of the non-blank lines that match no earlier line."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    filters = _JaccardFilters(
        *Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )
    with workspace(documents.sparkSession, _SPARK_CONF) as persist:
        # Checkpoint here, because copying whole rows is much faster than encoding long arrays as Parquet.
        with brief_checkpoint(_hash_lines(_lines(documents))) as hashed_lines:
            sets = persist(
                _build_distinct_sets(
                    hashed_lines, persist(_build_frequency_table(hashed_lines)), filters
                )
            )
        candidates = persist(
            _assign_bucket_positions(persist(_find_candidates(sets, filters)))
        )
        duplicates = _find_duplicate_positions(candidates, documents, filters, persist)
        positions = sets.selectExpr("place.*", "false AS is_matched")
        line_numbers_expr = "array_except(collect_list(line_no), collect_list(line_no) FILTER (WHERE is_matched))"
        return materialise(
            positions.union(duplicates.selectExpr("place.*", "true"))
            .repartition("fingerprint", "id")
            .groupBy("fingerprint", "id")
            .agg(*sql(line_numbers=line_numbers_expr))
            .selectExpr("struct(id, fingerprint) AS key", "line_numbers")
        )


def drop_similar_lines(
    documents: DataFrame, threshold: float = 0.8, min_words_left: int = 0
) -> DataFrame:
    """Remove lines whose word set has a Jaccard similarity of at least `threshold` to an earlier line's.

    Lines are split on line feeds and ordered by `doc_id`, then by position; texts that share an id are
    ordered by their hash. The earlier line may be in the same document, and may itself be removed.
    Blank lines are always kept, so null and empty texts are returned unchanged. Rows with the same id
    and text count as one document and all get the same result. Lines and texts are never truncated for
    comparison. A document that loses lines is dropped if fewer than `min_words_left` words remain. Other
    columns pass through, except that an integer `n_chars` is recomputed. Empty input gives empty output.
    """
    all_indices = "sequence(0, size(lines) - 1)"
    removed_indices = rf"filter(array_except({all_indices}, coalesce(line_numbers, array())), at -> lines[at] RLIKE '\\S')"
    remaining_text = rf"array_join(transform(array_except({all_indices}, removed), at -> lines[at]), '\n')"
    rows = (
        to_keyed_rows(documents)
        .join(
            find_first_occurrence_lines(documents, threshold).hint("shuffle_hash"),
            "key",
            "left",
        )
        .withColumn("lines", expr(r"split(row.text, '\n')"))
        .withColumn("removed", expr(removed_indices))
        .withColumn(
            "shortened",
            evaluate_once(expr(f"if(size(removed) > 0, {remaining_text}, NULL)")),
        )
    )
    if min_words_left:
        rows = rows.where(
            rf"shortened IS NULL OR regexp_count(shortened, '\\S+') >= {min_words_left}"
        )
    updated_row = col("row").withField("text", coalesce("shortened", "row.text"))
    if (n_chars_type := dict(documents.dtypes).get("n_chars")) in ("int", "bigint"):
        updated_row = updated_row.withField(
            "n_chars", coalesce(length("shortened").cast(n_chars_type), "row.n_chars")
        )
    return rows.select(updated_row.alias("row")).select("row.*")
