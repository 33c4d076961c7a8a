"""Jaccard similarity self-join on word n-grams, using a MinHash LSH forest (Bawa, Condie and Ganesan 2005).

A text's signature gives it a label in each tree. Each tree is a trie stored as sorted labels, where a
node is a contiguous range of labels with a common prefix. The search starts at the leaves and shortens
the prefix level by level. After each level, the links found for a text are used to estimate how many were
missed, and the text is marked settled once it meets the target recall. Settled texts in the same group are
no longer compared, so dense regions stop at long prefixes while sparse ones continue. They are still compared
with texts outside their group, down to the depth where a link exactly at the threshold meets the target
recall, since that link may be the only bridge to another group. Candidates are then verified on their n-grams.

Texts with identical n-gram sets are deduplicated before indexing. The members of an oversized node are first
compared with one centre text, and those close to it form a core, whose links follow from the triangle
inequality without pairwise comparisons. The rest of the node is split into tiles of bounded size, and each
pair belongs to exactly one tile across the forest. Pairs are stored only as bits within a tile, which returns
each text's link count and one edge connecting it to its group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, monotonically_increasing_id

from hearsay.functions.columns import sql
from hearsay.llm.arrays import binary_array, rebatch_by_size, rebatch_by_key
from hearsay.llm.corpus import (
    KEY_TYPE,
    NULL_ID_SENTINEL,
    Materializer,
    document_key,
    to_keyed_rows,
    materialise,
    valid_utf8_text,
    workspace,
)
from hearsay.llm.forest_tiles import (
    TILE_KEYS,
    ForestConfig,
    propose,
    compute_shingle_sets,
    compute_signatures,
    verify,
)
from hearsay.operators.graph import Graph, connected_components
from hearsay.operators.lookups import broadcast_if_small, prefilter_for_join
from hearsay.operators.skew import salted_lookup

_CANDIDATE_SCHEMA = "depth int, tree int, node bigint, low bigint, high bigint, member bigint, seat bigint, partners binary"
_LINK_STATS_SCHEMA = "found double, missed double, leader bigint"


def _add_signatures(
    batches: Iterator[pa.RecordBatch], forest: ForestConfig
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        yield pa.record_batch(
            {"key": batch["key"], **compute_signatures(batch["text"], forest)}
        )


def _add_shingles(
    batches: Iterator[pa.RecordBatch], forest: ForestConfig
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        shingles, offsets = compute_shingle_sets(batch["text"], forest.shingle_words)
        yield batch.drop_columns("text").append_column(
            "shingles", binary_array(offsets, shingles)
        )


def _apply_per_tile(
    rows: DataFrame,
    sort_expr: str,
    func: Callable[..., pa.RecordBatch | None],
    schema: str,
) -> DataFrame:
    """Apply `func` to each tile's rows, sorted by `sort_expr`. Most tiles are tiny, so results are batched."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for result in map(func, rebatch_by_key(batches, *TILE_KEYS))
            if result is not None
        )
        while chunk := list(islice(results, 128)):
            yield pa.concat_batches(chunk)

    return (
        rows.repartition(*TILE_KEYS)
        .sortWithinPartitions("node", *TILE_KEYS, expr(sort_expr))
        .mapInArrow(process_partition, schema)
    )


def _explode_by_tree(members: DataFrame, forest: ForestConfig, depth: int) -> DataFrame:
    """Explode `trees` into one row per member and `tree`, adding the member's `node` at `depth`."""
    node_id = expr(f"xxhash64(tree, {forest.prefix(depth)})")
    return members.withColumn("tree", explode("trees")).withColumn("node", node_id)


def _accompanied(shingle_sets: DataFrame, forest: ForestConfig) -> DataFrame:
    """Return the shingle sets that collide with another set at the shortest prefix.

    `trees` lists the trees with a collision, and `crowd` is the total size of the set's oversized nodes.
    """
    with_all_trees = shingle_sets.withColumn(
        "trees", expr(f"sequence(0, {forest.trees - 1})")
    )
    entries = _explode_by_tree(with_all_trees, forest, forest.least_depth()).select(
        "member", "tree", "node"
    )
    shared_nodes = entries.groupBy("node").count().where("count > 1")
    collision_aggs = sql(
        trees="collect_list(tree)",
        crowd=f"sum(if(count > {forest.block_texts}, count, 0))",
    )
    collisions = (
        salted_lookup(entries, shared_nodes, "node")
        .where("count > 1")
        .groupBy("member")
        .agg(*collision_aggs)
    )
    return shingle_sets.select(
        "member", "signature", *sql(weight=forest.weight())
    ).join(collisions, "member")


def _tiles(members: DataFrame, forest: ForestConfig, depth: int) -> DataFrame:
    """Return one row per member and tile, for the branching nodes at `depth`.

    Members of the same `party` (a core or a settled group) need not be compared with each other. A node's
    largest party is assigned to its last blocks, which are only paired with the remaining blocks.
    """
    child_expr = (
        "member" if depth == forest.depth else f"xxhash64({forest.prefix(depth + 1)})"
    )
    entries = _explode_by_tree(members, forest, depth).select(
        "member", "tree", "node", "weight", "party", *sql(child=child_expr)
    )
    passive_weight = "max(if(party IS NULL, 0, weight))"
    nodes = (
        entries.groupBy("node", "party")
        .agg(
            *sql(
                weight="sum(weight)", first_child="min(child)", last_child="max(child)"
            )
        )
        .groupBy("node")
        .agg(
            *sql(
                passive_party="max_by(party, weight) FILTER (WHERE party IS NOT NULL)",
                active=f"ceil((sum(weight) - {passive_weight}) / {forest.block_shingles})",
                passive=f"ceil({passive_weight} / {forest.block_shingles})",
                branches="min(first_child) != max(last_child)",
            )
        )
    )
    is_passive = "party = passive_party"
    member_hash = "xxhash64(member, tree)"
    return (
        salted_lookup(
            entries.drop("child", "weight"),
            nodes.where("branches AND active > 0"),
            "node",
        )
        .where("branches")
        .withColumn(
            "block",
            expr(
                f"if({is_passive}, active + pmod({member_hash}, passive), pmod({member_hash}, active))"
            ),
        )
        .withColumn(
            "other",
            expr(f"explode(sequence(0L, active + if({is_passive}, 0, passive) - 1))"),
        )
        .select(
            "member",
            "tree",
            "node",
            "block",
            *sql(low="least(block, other)", high="greatest(block, other)"),
        )
        .join(
            members.select("member", "signature", *sql(core="coalesce(party, member)")),
            "member",
        )
        .withColumn("depth", lit(depth))
    )


def _settled(candidates: DataFrame, forest: ForestConfig, depth: int) -> DataFrame:
    """Return the members that meet the target recall after `depth`, each with a `party` id distinct from all core ids.

    Each member is assumed to have one extra link exactly at the threshold, so that a few close matches
    don't end its search early.
    """
    expected_missed = f"sum(missed) + {forest.miss_odds(forest.threshold, depth)}D"
    recall_aggs = sql(
        is_settled=f"{expected_missed} <= {1 - forest.recall}D * (sum(found) + 1)",
        party="-1 - min(leader)",
    )
    return (
        candidates.groupBy("member")
        .agg(*recall_aggs)
        .where("is_settled")
        .select("member", "party")
    )


class _SimilarityJoin:
    """The stages of one similarity join and the intermediate tables they share."""

    def __init__(
        self, documents: DataFrame, forest: ForestConfig, materializer: Materializer
    ):
        self._forest, self._keep = forest, materializer
        self._texts = documents.select(document_key().alias("key"), valid_utf8_text())
        schema = f"key {KEY_TYPE}, digest binary, size bigint, signature binary"
        self._rows = materializer(
            self._texts.mapInArrow(partial(_add_signatures, forest=forest), schema)
        )
        set_aggs = sql(
            key="min(key)",
            copies="count(*)",
            size="min(size)",
            signature="min(signature)",
        )
        distinct_sets = self._rows.groupBy("digest").agg(*set_aggs)
        self._sets = materializer(
            distinct_sets.withColumn("member", monotonically_increasing_id())
        )
        self._accompanied = materializer(_accompanied(self._sets, forest))

    def verified(self, candidates: DataFrame, threshold: Fraction) -> DataFrame:
        """Run `verify` on every tile. N-grams are recomputed only for texts that have a candidate."""
        members = candidates.select("member").distinct()
        candidate_keys = self._keep(
            self._sets.select("member", "key", "copies").join(members, "member")
        )
        texts = (
            prefilter_for_join(
                self._texts, candidate_keys, candidate_keys.count(), ["key"]
            )
            .dropDuplicates(["key"])
            .join(candidate_keys, "key")
        )
        shingled = texts.select("member", "copies", "text").mapInArrow(
            partial(_add_shingles, forest=self._forest),
            "member bigint, copies bigint, shingles binary",
        )
        tiles = candidates.join(self._keep(shingled), "member")
        schema = "member bigint, leader bigint, links bigint"
        return self._keep(
            _apply_per_tile(tiles, "seat", partial(verify, threshold=threshold), schema)
        )

    def cores(self, min_similarity: Fraction) -> DataFrame:
        """Return members with at least `min_similarity` to the centre of their `core`, and their `links` within it.

        A member's centre is the member with the largest `crowd` among those that share a node with it.
        """
        forest = self._forest
        materializer = self._keep
        dense_members = self._accompanied.where("crowd > 0")
        if dense_members.isEmpty():
            return dense_members.limit(0).select(
                "member", *sql(core="member", links="0L")
            )
        entries = _explode_by_tree(dense_members, forest, forest.least_depth()).select(
            "member", "weight", "crowd", "node"
        )
        centres = entries.groupBy("node").agg(*sql(centre="max(struct(crowd, member))"))
        centres_by_member = salted_lookup(entries, centres, "node").groupBy(
            "member", "weight"
        )
        assignments = materializer(
            centres_by_member.agg(*sql(node="max(centre).member"))
        )
        non_centres = materializer(
            assignments.join(
                assignments.selectExpr("node AS member").distinct(),
                "member",
                "left_anti",
            )
        )

        # Each tile holds the centre at position 0 and a block of its members, which are compared only with the centre.
        block_counts = non_centres.groupBy("node").agg(
            *sql(blocks=f"ceil(sum(weight) / {forest.block_shingles})")
        )
        centre_cols = sql(
            member="node",
            low="explode(sequence(0L, blocks - 1))",
            seat="0",
            partners="X'00'",
        )
        member_cols = sql(
            member="member",
            low="pmod(xxhash64(member), blocks)",
            seat="1",
            partners="X'80'",
        )
        tiles = block_counts.select("node", *centre_cols).union(
            salted_lookup(non_centres, block_counts, "node").select(
                "node", *member_cols
            )
        )
        matches = self.verified(
            materializer(tiles.select("*", *sql(depth="0", tree="0", high="low"))),
            min_similarity,
        )

        core_members = (
            matches.selectExpr("member", "leader AS core")
            .distinct()
            .join(self._sets, "member")
        )
        core_members = materializer(core_members.select("member", "core", "copies"))
        core_sizes = core_members.groupBy("core").agg(*sql(documents="sum(copies)"))
        link_cols = sql(links="documents - copies")
        return materializer(
            salted_lookup(core_members, core_sizes, "core").select(
                "member", "core", *link_cols
            )
        )

    def search(self, cores: DataFrame) -> DataFrame:
        """Generate candidates for all tiles, shortening prefixes wherever the target recall is not yet met."""
        forest = self._forest
        level_candidates = []
        schema = f"{_CANDIDATE_SCHEMA}, {_LINK_STATS_SCHEMA}"
        groups = core_groups = cores.selectExpr("member", "core AS party")
        for depth in range(forest.depth, forest.least_depth() - 1, -1):
            if level_candidates:
                settled = _settled(
                    reduce(DataFrame.union, level_candidates), forest, depth + 1
                )
                groups = core_groups.union(
                    settled.join(core_groups, "member", "left_anti")
                )
            members = self._keep(self._accompanied.join(groups, "member", "left"))
            tiles = _tiles(members, forest, depth)
            label_expr = forest.prefix(forest.depth)
            level_candidates.append(
                self._keep(
                    _apply_per_tile(
                        tiles, label_expr, partial(propose, forest=forest), schema
                    )
                )
            )
        return reduce(DataFrame.union, level_candidates).drop(
            "found", "missed", "leader"
        )

    def classes(self, links: DataFrame) -> DataFrame:
        """Return each row's `key`, the minimum key in its class as `first`, and `n_links`."""
        bidirectional_edges = "inline(array(struct(member AS node, leader AS target), struct(leader AS node, member AS target)))"
        components = connected_components(
            Graph(
                links.where("member != leader")
                .selectExpr(bidirectional_edges)
                .distinct()
            )
        )
        linked_sets = self._keep(
            self._sets.join(
                components.selectExpr("node AS member", "component"), "member", "left"
            )
            .join(
                links.groupBy("member").agg(*sql(links="sum(links)")), "member", "left"
            )
            .select(
                "digest",
                "key",
                *sql(
                    class_no="nvl(component, member)",
                    n_links="copies - 1 + nvl(links, 0)",
                ),
            )
            .where("n_links > 0")
        )
        min_keys = linked_sets.groupBy("class_no").agg(*sql(first="min(key)"))
        labelled_sets = salted_lookup(linked_sets.drop("key"), min_keys, "class_no")
        rows = salted_lookup(
            self._rows.select("digest", "key"), labelled_sets, "digest"
        )
        return rows.select(
            "key", *sql(first="coalesce(first, key)", n_links="coalesce(n_links, 0)")
        )


def _compute_classes(
    documents: DataFrame, forest: ForestConfig, count_links: bool
) -> DataFrame:
    """Compute `_SimilarityJoin.classes`. Without `count_links`, `n_links` only indicates whether a row has any links.

    Two texts within half the maximum distance of a centre are guaranteed to be linked. When only the classes
    are needed, it is enough for each text to be linked to the centre.
    """
    threshold = Fraction(forest.threshold).limit_denominator(10**6)
    with workspace(documents.sparkSession) as materializer:
        similarity_join = _SimilarityJoin(documents, forest, materializer)
        cores = similarity_join.cores((1 + threshold) / 2 if count_links else threshold)
        links = similarity_join.verified(similarity_join.search(cores), threshold)
        return materialise(
            similarity_join.classes(
                links.union(cores.select("member", "core", "links"))
            )
        )


def jaccard_classes(
    documents: DataFrame, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `class_id` and `n_links` for each document.

    Two rows are linked if the n-grams of their lower-cased words have a Jaccard similarity of at least
    the threshold. Every link is verified, exact duplicates are never missed, and other links are found with
    the configured recall. A class is a connected component, identified by its minimum `doc_id` (null if it
    has none). A text shorter than an n-gram counts as a single n-gram, so all null and empty texts are
    duplicates of each other. Repeated rows also count as duplicates, and each gets an output row. Texts are
    compared in full regardless of length. Empty input produces empty output.
    """
    id_cols = sql(
        doc_id=f"nullif(key.id, {NULL_ID_SENTINEL}L)",
        class_id=f"nullif(first.id, {NULL_ID_SENTINEL}L)",
    )
    return _compute_classes(documents, forest, count_links=True).select(
        *id_cols, "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Keep the row with the minimum `doc_id`, unchanged, from each of the `jaccard_classes`.

    Ties on `doc_id` are broken by a hash of the text, then by the remaining columns.
    """
    key_counts = (
        _compute_classes(documents, forest, count_links=False)
        .where("n_links > 0")
        .groupBy("key", "first")
        .count()
    )
    affected_keys = materialise(
        key_counts.where("key != first OR count > 1").selectExpr(
            "key", "key = first AS stays"
        )
    )
    rows = to_keyed_rows(documents)
    repeated_keys = affected_keys.where("stays")
    result = rows.join(
        broadcast_if_small(affected_keys, affected_keys.count()), "key", "left_anti"
    )
    if not repeated_keys.isEmpty():
        deduplicated = (
            rows.join(repeated_keys, "key", "left_semi")
            .groupBy("key")
            .agg(*sql(row="min_by(row, to_json(row))"))
        )
        result = result.union(deduplicated)
    return result.select("row.*")
