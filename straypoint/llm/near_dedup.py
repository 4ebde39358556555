"""Cluster near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Documents with identical sets are deduplicated into one *node*.
2. An LSH forest generates a few candidates per node and tree, which are verified on the full sets.
3. Dense regions of the forest skip all-pairs comparison. If a region still spans several connected
   components, an exact prefix-filter join (Xiao et al., WWW 2008) finds the remaining edges between
   them. The leaf size therefore bounds the work without affecting recall.
4. Components with too few shingles in common are pruned entirely. Where many candidates remain,
   they are compared in tiles that emit only edges, so the number of stored pairs grows linearly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    monotonically_increasing_id,
    nvl,
    struct,
)

from straypoint.kernels.columns import flatten_list_column
from straypoint.kernels.overlap import count_shared_tokens
from straypoint.llm.arrays import (
    union_sets,
    build_list_array,
    mix64,
    row_sums,
    split_tile_roles,
)
from straypoint.llm.components import (
    find_dense_cells,
    find_dense_regions,
    find_component_roots,
    with_component_id,
)
from straypoint.llm.frames import (
    SizedTable,
    attach,
    contested_tiles,
    document_keys,
    select_keyed_texts,
)
from straypoint.llm.minhash import (
    find_prefix_candidates,
    shingle_sets,
    compute_signatures,
    required_tree_count,
)
from straypoint.llm.texts import column, with_computed_columns
from straypoint.plans.joins import find_hot_keys, join_within_groups, salted_join
from straypoint.plans.limits import max_partitions

DOCUMENT = ("id_hash", "text_hash")
SET = ("set_a", "set_b")
# A shingle found in more components (sides) than this is assumed to be shared by any two of them.
FEW_SIDES = 8
SHINGLES_PER_TILE = 1 << 20


def find_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
    miss_rate: float = 1e-5,
    leaf_rows: int = 4,
    tile_rows: int = 1024,
) -> DataFrame:
    """Cluster near-duplicate documents, adding ``n_shingles``, ``component_id`` and ``kept``.

    Texts are split on ASCII whitespace, and A-Z are lowercased. A document's set holds all distinct
    n-grams of ``shingle_words`` words in its text; a shorter text is a single shingle. Two
    documents share an edge if their Jaccard similarity is at least ``percent`` percent. Every edge
    is verified on the full sets of 64-bit shingle hashes, and a pair exactly at the threshold is
    missed with probability ``miss_rate``. ``component_id`` is the minimum key in the connected
    component, and ``kept`` flags the document with that key.

    A null text or one without words has an empty set and matches nothing. Duplicate rows are
    kept or dropped together. A null key is never chosen as the minimum.

    Args:
        leaf_rows, tile_rows: bound the work per node and per task without affecting the result.
    """
    if not (0 < percent <= 100 and shingle_words >= 1):
        raise ValueError(
            "percent must lie between 1 and 100, and a shingle needs a word"
        )
    search = _PairSearch(
        shingle_words,
        percent,
        required_tree_count(percent, miss_rate),
        leaf_rows,
        tile_rows,
    )
    results = SizedTable.computed(
        docs.sparkSession,
        lambda: search.run(select_keyed_texts(docs, key, text)),
        "nvl(octet_length(string(component_id)), 0)",
    )
    component_id = coalesce("component_id", column(key))
    return attach(docs, results, document_keys(key, text)).withColumns(
        {"component_id": component_id, "kept": component_id.eqNullSafe(column(key))}
    )


@dataclass(frozen=True)
class _PairSearch:
    shingle_words: int
    percent: int
    n_trees: int
    leaf_rows: int
    tile_rows: int

    def run(self, texts: DataFrame) -> DataFrame:
        """Compute ``n_shingles`` for every document and ``component_id`` for those with a match."""
        signatures = SizedTable.of(self.sign(texts)).rows
        nodes = SizedTable.of(_distinct_sets(signatures), "8 * size(signature)")
        candidates = SizedTable.of(self.forest_candidates(nodes.rows)).rows
        sets = self.full_sets(texts, nodes, candidates)

        edges = self.confirmed(
            candidates.filter("other IS NOT NULL").drop("region"), sets.rows
        )
        roots = find_component_roots(edges, sets.n_rows)
        unresolved = _unresolved_nodes(
            candidates.filter("region IS NOT NULL").drop("other"), roots
        )
        if unresolved.n_rows:
            prefixes = SizedTable.of(
                self.prefixes(unresolved.joined_to(sets.rows, "node"))
            )
            if prefixes.n_rows:
                edges = self.links_across_sides(prefixes.rows, sets).union(roots.rows)
                roots = find_component_roots(edges, sets.n_rows)

        components = with_component_id(
            nodes.numbers("node", "id", "n_rows", *SET), roots
        )
        return (
            SizedTable.of(components.select(*SET, "component_id"))
            .joined_to(
                signatures.select(*DOCUMENT, *SET, "n_shingles"), *SET, how="left"
            )
            .drop(*SET)
            .distinct()
        )

    def sign(self, texts: DataFrame) -> DataFrame:
        """Replace each text with its shingle set's size, 128-bit hash and MinHash signature."""
        n_words = self.shingle_words
        n_trees = self.n_trees

        def compute_batch_signatures(texts: pa.Array) -> tuple:
            shingles, offsets = shingle_sets(texts, n_words)
            hash_halves = (
                row_sums(mix64(shingles + seed).view(np.int64), offsets)
                for seed in (1, 2)
            )
            packed = compute_signatures(shingles, offsets, n_trees).ravel()
            return (
                np.diff(offsets),
                *hash_halves,
                build_list_array(packed, n_trees * np.arange(len(offsets))),
            )

        schema = (
            "n_shingles bigint, set_a bigint, set_b bigint, signature array<bigint>"
        )
        return with_computed_columns(
            texts, col("text"), compute_batch_signatures, schema
        ).drop("text")

    def forest_candidates(self, nodes: DataFrame) -> DataFrame:
        """Return ``node`` rows with either a candidate in ``other`` or an unresolved ``region``."""
        percent, leaf_rows = self.percent, self.leaf_rows

        def generate_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                region, branch, size, node = (
                    values.to_numpy() for values in batch.columns
                )
                pairs, unresolved = find_prefix_candidates(
                    region, branch, size, leaf_rows
                )
                sizes_compatible = 100 * size[pairs].min(axis=0) >= percent * size[
                    pairs
                ].max(axis=0)
                lower, higher = np.sort(
                    node[pairs[:, sizes_compatible & (pairs[0] != pairs[1])]], axis=0
                )
                names = ["node", "other", "region"]
                yield pa.record_batch(
                    [lower, higher, pa.nulls(len(lower), pa.int64())], names
                )
                nulls = pa.nulls(len(unresolved), pa.int64())
                yield pa.record_batch(
                    [node[unresolved], nulls, region[unresolved]], names
                )

        paths = nodes.selectExpr(
            "*", "posexplode(signature) AS (tree, prefix)"
        ).selectExpr(
            "xxhash64(tree, prefix) AS region",
            f"signature[(tree + 1) % {self.n_trees}] AS branch",
            "n_shingles",
            "node",
        )
        # Including the node in the range key spreads even identical paths across partitions.
        sorted_paths = paths.repartitionByRange(*paths.columns).sortWithinPartitions(
            *paths.columns
        )
        return sorted_paths.mapInArrow(
            generate_candidates, "node bigint, other bigint, region bigint"
        ).distinct()

    def full_sets(
        self, texts: DataFrame, nodes: SizedTable, candidates: DataFrame
    ) -> SizedTable:
        """Rescan the texts to compute ``node, shingles`` for the candidate nodes only."""
        n_words = self.shingle_words

        def compute_batch_shingles(texts: pa.Array) -> tuple:
            shingles, offsets = shingle_sets(texts, n_words)
            return (build_list_array(shingles.view(np.int64), offsets),)

        doc_keys = join_within_groups(
            nodes.rows.select("node", *DOCUMENT),
            _distinct_endpoints(candidates),
            ["node"],
        )
        node_texts = (
            SizedTable.of(doc_keys).joined_to(texts, *DOCUMENT).select("node", "text")
        )
        sets = with_computed_columns(
            node_texts.dropDuplicates(["node"]),
            col("text"),
            compute_batch_shingles,
            "shingles array<bigint>",
        )
        return SizedTable.of(sets.drop("text"), "8 * size(shingles)")

    def confirmed(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the ``node, other`` pairs whose sets meet the similarity threshold."""
        joined = pairs
        # Never broadcast the sets: a few thousand of them would exhaust the broadcast budget.
        for join_key, set_col in (("node", "a"), ("other", "b")):
            joined = salted_join(
                joined,
                sets.toDF(join_key, set_col),
                [join_key],
                find_hot_keys(pairs, [join_key]),
            )
        is_match = self.is_enough("size(array_intersect(a, b))", "size(a)", "size(b)")
        return joined.filter(is_match).select("node", "other")

    def is_enough(self, overlap: str, size: str, other_size: str) -> str:
        """Build a SQL predicate for the Jaccard threshold from the overlap and both set sizes."""
        return f"{100 + self.percent}L * {overlap} >= {self.percent}L * ({size} + {other_size})"

    def prefixes(self, sets: DataFrame) -> DataFrame:
        """Return each shingle, as ``cell``, that could be the first shared by a cross-component match.

        Such a pair can only share shingles that occur in multiple components. With these sorted
        rarest first, enough must remain (``left``) from the first shared one to meet the threshold.
        The overlap of two nodes is also bounded by the overlap of their components.
        """
        shingles = sets.selectExpr(
            "node", "side", "size(shingles) n", "explode(shingles) cell"
        )
        shingle_stats = shingles.groupBy("cell").agg(
            expr("count(*) AS frequency"),
            expr("min(n) AS least_n"),
            expr("min(side) != max(side) AS is_shared"),
        )
        shared = SizedTable.of(
            shingle_stats.filter("is_shared").drop("is_shared")
        ).joined_to(shingles, "cell")
        shared_by_node = shared.groupBy("node", "side", "n").agg(
            expr("sort_array(collect_list(struct(frequency, cell, least_n))) AS shared")
        )
        can_match = self.is_enough("size(shared)", "n", "array_min(shared.least_n)")
        shared_by_node = SizedTable.of(
            shared_by_node.filter(
                f"100L * size(shared) >= {self.percent}L * n AND {can_match}"
            )
        )
        return (
            _max_overlap_by_side(shared_by_node.rows)
            .joined_to(shared_by_node.rows, "side")
            .selectExpr(
                "node",
                "side",
                "n",
                "most",
                "size(shared) n_shared",
                "posexplode(shared)",
            )
            .withColumn("left", expr("least(n_shared - pos, most)"))
            .filter(f"100L * left >= {self.percent}L * n")
            .filter(self.is_enough("left", "n", "col.least_n"))
            .select("col.cell", "node", "side", "n", "left")
        )

    def links_across_sides(self, prefixes: DataFrame, sets: SizedTable) -> DataFrame:
        """Find enough edges to merge all components with matching nodes that share a prefix shingle."""
        dense_cells = find_dense_cells(prefixes)
        if not dense_cells.n_rows:
            return self.links_in_pairs(prefixes, sets)
        regions = find_dense_regions(prefixes, dense_cells, sets.n_rows)
        labeled = regions.joined_to(prefixes, "side", how="left")
        labeled = dense_cells.select("cell", "cell AS crowd").joined_to(
            labeled, "cell", how="left"
        )
        dense = (
            labeled.selectExpr("nvl(region, crowd) AS cell", "node", "side")
            .dropna()
            .distinct()
        )
        sparse = labeled.filter("crowd IS NULL").withColumn(
            "side", nvl("region", "side")
        )
        sparse_edges = self.links_in_pairs(sparse.select(prefixes.columns), sets)
        return sparse_edges.union(self.links_in_tiles(SizedTable.of(dense).rows, sets))

    def links_in_tiles(self, members: DataFrame, sets: SizedTable) -> DataFrame:
        """Compare each cell's members by matrix multiplication; return a spanning forest per tile."""
        percent = self.percent

        def compare_tile(tile: pa.Table) -> pa.Table:
            queries, points, pair_mask = split_tile_roles(tile)
            query_sets, point_sets = (
                flatten_list_column(tile["shingles"].take(rows))
                for rows in (queries, points)
            )
            size_sums = query_sets[1][:, None] + point_sets[1]
            is_match = (100 + percent) * count_shared_tokens(
                query_sets, point_sets
            ) >= percent * size_sums
            left, right = np.nonzero(pair_mask & is_match)
            node = tile["node"].to_numpy()
            root = node[
                union_sets(
                    np.arange(len(tile)), np.stack([queries[left], points[right]])
                )
            ]
            return pa.table({"node": node, "other": root}).filter(node != root)

        tiles = contested_tiles(
            members, min(self.tile_rows, SHINGLES_PER_TILE // sets.width + 1)
        )
        tiles = salted_join(tiles, sets.rows, ["node"], find_hot_keys(tiles, ["node"]))
        tiles = tiles.repartition(max_partitions(tiles.sparkSession), "cell", "tile")
        return tiles.groupBy("cell", "tile").applyInArrow(
            compare_tile, "node bigint, other bigint"
        )

    def links_in_pairs(self, prefixes: DataFrame, sets: SizedTable) -> DataFrame:
        pairs = SizedTable.of(self.pairs_across_sides(prefixes))
        if not pairs.n_rows:
            return pairs.rows
        candidate_sets = SizedTable(
            _distinct_endpoints(pairs.rows), sets.n_rows, 1
        ).joined_to(sets.rows, "node")
        return self.confirmed(pairs.rows, candidate_sets)

    def pairs_across_sides(self, prefixes: DataFrame) -> DataFrame:
        """Return cross-component node pairs that share a cell and pass the overlap upper bound."""
        tiles = contested_tiles(prefixes, self.tile_rows)
        queries = tiles.filter("as_query").alias("q")
        points = tiles.filter("as_point").alias("p")
        return (
            queries.join(points.hint("merge"), ["cell", "tile"])
            .filter("q.side != p.side AND (p.is_major OR q.node < p.node)")
            .filter(self.is_enough("least(q.left, p.left)", "q.n", "p.n"))
            .selectExpr(
                "least(q.node, p.node) AS node", "greatest(q.node, p.node) AS other"
            )
            .distinct()
        )


def _max_overlap_by_side(shared_by_node: DataFrame) -> SizedTable:
    """Compute an upper bound (``most``) on the shingles each ``side`` shares with any one other."""
    side_shingles = SizedTable.of(
        shared_by_node.selectExpr("side", "explode(shared.cell) AS cell").distinct()
    )
    frequency_flags = side_shingles.rows.groupBy("cell").agg(
        expr(f"count(*) > {FEW_SIDES} AS is_wide")
    )
    side_shingles = SizedTable(frequency_flags, side_shingles.n_rows, 2).joined_to(
        side_shingles.rows, "cell"
    )
    rare_overlaps = (
        side_shingles.filter("NOT is_wide")
        .groupBy("cell")
        .agg(collect_list("side").alias("sides"))
        .selectExpr("sides", "explode(sides) AS side")
        .selectExpr("side", "explode(array_remove(sides, side)) AS other")
    )
    frequent_overlaps = side_shingles.filter("is_wide").selectExpr(
        "side", "side AS other"
    )
    counts = rare_overlaps.union(frequent_overlaps).groupBy("side", "other").count()
    max_overlap_expr = (
        "max(if(side = other, count, 0)) + max(if(side = other, 0, count)) AS most"
    )
    return SizedTable.of(counts.groupBy("side").agg(expr(max_overlap_expr)))


def _distinct_endpoints(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "explode(array_compact(array(node, other))) AS node"
    ).distinct()


def _distinct_sets(signatures: DataFrame) -> DataFrame:
    """Deduplicate non-empty sets, giving each a ``node`` ID and a representative document's keys."""
    representative = first(struct(*DOCUMENT, "signature")).alias("example")
    return (
        signatures.filter("n_shingles > 0")
        .groupBy(*SET, "n_shingles")
        .agg(F.min("id").alias("id"), count("*").alias("n_rows"), representative)
        .select("*", "example.*", monotonically_increasing_id().alias("node"))
        .drop("example")
    )


def _unresolved_nodes(region_nodes: DataFrame, roots: SizedTable) -> SizedTable:
    """Return each ``node`` and its component (``side``) in regions that span multiple components."""
    members = roots.joined_to(region_nodes, "node", how="left").selectExpr(
        "region", "node", "nvl(root, node) AS side"
    )
    regions = members.groupBy("region").agg(
        expr("min(side) != max(side) AS is_divided")
    )
    split_regions = SizedTable.of(regions.filter("is_divided").select("region"))
    return SizedTable.of(
        split_regions.joined_to(members, "region").select("node", "side").distinct()
    )
