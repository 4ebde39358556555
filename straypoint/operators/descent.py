"""NN-descent (Dong, Charikar and Li, WWW 2011) implemented as joins on ids.

A neighbour of a neighbour is likely a neighbour too. So each round runs a local join over every
point's candidate set (the ``circle`` column): the point, its neighbours and its nearest reverse
neighbours. A round shuffles a bounded number of rows per point, regardless of the table size.

Candidate sets are processed in tiles of nearby points, whose sets overlap heavily, and each vector
is shuffled to a tile only once. Every round partitions the points into tiles along a new random
Z-order curve and also compares all pairs of a tile's points, which initializes the neighbour lists
and lets them escape local optima.

As the table grows, a curve splits a small cluster across more and more tiles. So each round also
tries a graph-based tiling, which co-locates each point with its *anchor*; a cluster has few
anchors. Both tilings are costed on ids alone, and the one that shuffles fewer vectors is used.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count_if,
    expr,
    lit,
    posexplode,
    xxhash64,
)

from straypoint.kernels.columns import vectors
from straypoint.kernels.local_joins import find_improving_edges
from straypoint.operators.neighbors import merge_neighbors
from straypoint.plans.joins import join_within_groups, lookup_join
from straypoint.plans.limits import Limits
from straypoint.plans.ordering import top_rows, with_position
from straypoint.plans.scratch import materialize, materialize_with_metrics
from straypoint.plans.tiles import union_queries_and_points, group_by_tile

TILE_ROWS = 4096
FIRST_CURVES = 2
CURVE_AXES = 24
GUIDE_ROWS = 512
# The anchor search follows only a point's nearest edges, since longer ones often leave its cluster.
ANCHOR_EDGES = 4
ANCHOR_HOPS = 4


class BudgetExceededError(Exception):
    """Raised instead of running a round that would shuffle more vectors than the budget allows."""


@dataclass
class NNDescent:
    """Refines lists of ``width`` neighbours, represented as edges with a ``neighbor_rank``.

    Attributes:
        points: materialized rows of ``id, features``.
        guide: the coordinates of a small sample of points, used to fit the curves to the data.
        budget: the remaining number of vectors that may be shuffled to tiles.
    """

    points: DataFrame
    n_points: int
    width: int
    guide: np.ndarray
    budget: float = np.inf

    @classmethod
    def over(
        cls, points: DataFrame, n_points: int, width: int, budget: float = np.inf
    ) -> NNDescent:
        """Create an instance for ``points``. ``budget`` excludes the cost of the initial edges."""
        points = points.select("id", "features")
        sample = points.orderBy(xxhash64("id"), "id").limit(GUIDE_ROWS).toArrow()
        budget += FIRST_CURVES * n_points
        return cls(points, n_points, width, vectors(sample["features"]), budget)

    def first_edges(self) -> DataFrame:
        """Build full initial neighbour lists from the tiles of a few Z-order curves."""
        empty_ids = array().cast("array<bigint>")
        initial_state = {
            "neighbor_ids": empty_ids,
            "circle": empty_ids,
            "radius": lit(np.inf),
        }
        curve_keys = array(
            *(_z_order_key(self.guide, seed) for seed in range(FIRST_CURVES))
        )
        sort_keys = self.points.select("id", curve_keys.alias("places"))
        edges = self._search(
            self.points.withColumns(initial_state),
            sort_keys,
            FIRST_CURVES,
            FIRST_CURVES,
        )
        return merge_neighbors(edges, self.width)

    def improved(self, edges: DataFrame, round_no: int) -> DataFrame:
        """Refine the edges by one round. A hub uses only its nearest reverse neighbours."""
        neighbor_lists = edges.groupBy("id").agg(
            collect_list("neighbor_id").alias("neighbor_ids"),
            F.max("dist").alias("radius"),
        )
        reverse_lists = (
            top_rows(edges, self.width, ["dist", "id"], "place", ["neighbor_id"])
            .groupBy(col("neighbor_id").alias("listed"))
            .agg(collect_list("id").alias("listed_by"))
            .withColumnRenamed("listed", "id")
        )
        candidate_ids = expr(
            "array_union(array(id) || neighbor_ids, nvl(listed_by, array()))"
        )
        state = join_within_groups(
            join_within_groups(self.points, neighbor_lists, ["id"]),
            reverse_lists,
            ["id"],
            how="left",
        )
        state = materialize(state.withColumn("circle", candidate_ids).drop("listed_by"))
        sort_keys = self._own_and_anchored_places(edges, FIRST_CURVES + round_no)
        new_edges = self._search(state, sort_keys, n_tilings=2, n_used=1)
        return merge_neighbors(
            new_edges.union(edges.select(new_edges.columns)), self.width
        )

    def _own_and_anchored_places(self, edges: DataFrame, seed: int) -> DataFrame:
        """Return ``id, places``: each point's Z-order key, alone and prefixed with its anchor's.

        Every point finds the point with the minimum id hash within a few hops, then takes that
        point's own minimum as its anchor. Points with many common neighbours thus share an anchor,
        as in the shingle ordering of Chierichetti et al. (KDD 2009).
        """

        def hash_id(col_name: str) -> Column:
            # Bijective on 64-bit integers, so a hash uniquely identifies its point.
            return xxhash64(lit(seed), col_name)

        def join_on_hash(df: DataFrame, lookup: DataFrame, width: int = 2) -> DataFrame:
            lookup = lookup.withColumnRenamed("lot", "asked")
            return lookup_join(
                df, lookup, ["asked"], table_rows=self.n_points, table_width=width
            )

        nearest = edges.filter(col("neighbor_rank") <= ANCHOR_EDGES).select(
            "id", "neighbor_id"
        )
        hop_edges = nearest.union(self.points.selectExpr("id", "id AS neighbor_id"))
        hop_edges = hop_edges.select(
            hash_id("id").alias("lot"), hash_id("neighbor_id").alias("asked")
        )
        min_hashes = materialize(
            hop_edges.groupBy("lot").agg(F.min("asked").alias("least"))
        )
        for _ in range(ANCHOR_HOPS - 1):
            min_hashes = materialize(
                join_on_hash(hop_edges, min_hashes)
                .groupBy("lot")
                .agg(F.min("least").alias("least"))
            )

        curve_key = _z_order_key(self.guide, seed)
        lookup_width = 2 + CURVE_AXES // 8
        keyed = materialize(
            self.points.select("id", hash_id("id").alias("lot"), curve_key.alias("own"))
        )
        anchored = keyed.withColumnRenamed("lot", "asked")
        for _ in range(2):
            anchored = join_on_hash(anchored, min_hashes).selectExpr(
                "id", "own", "least AS asked"
            )
        anchored = join_on_hash(
            anchored, keyed.selectExpr("lot", "own AS anchored"), lookup_width
        )
        return anchored.selectExpr("id", "array(own, anchored || own) AS places")

    def _search(
        self, state: DataFrame, sort_keys: DataFrame, n_tilings: int, n_used: int
    ) -> DataFrame:
        """Search the ``n_used`` tilings from ``sort_keys`` that shuffle the fewest vectors."""
        width, dims = self.width, len(self.guide)

        def search_tile(tile: pa.Table) -> pa.Table:
            return find_improving_edges(tile, width)

        queries = materialize(
            join_within_groups(
                self._tiles(sort_keys), state.select("id", "circle"), ["id"]
            )
        )
        members = queries.selectExpr(
            "tiling", "cell", "explode(array_append(circle, id)) AS id"
        )
        count_exprs = {str(n): count_if(col("tiling") == n) for n in range(n_tilings)}
        members, costs = materialize_with_metrics(members.distinct(), **count_exprs)
        selected = sorted(count_exprs, key=costs.get)[:n_used]
        n_shuffled = sum(map(costs.get, selected))
        if n_shuffled > self.budget:
            raise BudgetExceededError
        self.budget -= n_shuffled
        is_selected = f"tiling IN ({', '.join(selected)})"
        queries, members = (
            df.filter(is_selected).drop("tiling") for df in (queries, members)
        )

        size_hints = {"table_rows": self.n_points, "table_width": dims + width + 2}
        members = lookup_join(members, state.drop("circle"), ["id"], **size_hints)
        tiles = group_by_tile(
            union_queries_and_points(queries, members), [], n_shuffled
        )
        return tiles.applyInArrow(
            search_tile, "id bigint, neighbor_id bigint, dist double"
        )

    def _tiles(self, sort_keys: DataFrame) -> DataFrame:
        """Return ``id, tiling, cell``: equal-sized ranges of each ordering, splitting even ties."""
        limits = Limits.of(self.points.sparkSession)
        task_capacity = limits.task_rows(len(self.guide), self.width) // (
            2 * self.width + 1
        )
        tile_size = max(min(TILE_ROWS, limits.cell_rows, task_capacity), self.width + 1)
        n_tiles = max(self.n_points // tile_size, 1)
        ordered = with_position(
            sort_keys.select("id", posexplode("places")), ["pos", "col", "id"]
        )
        tile_expr = f"least((position % {self.n_points}) div {self.n_points // n_tiles}, {n_tiles - 1})"
        return ordered.selectExpr(
            "id", "pos AS tiling", f"pos * {n_tiles}L + {tile_expr} AS cell"
        )


def _z_order_key(sample: np.ndarray, seed: int) -> Column:
    """Build a Z-order key over random projections, each quantized by its rank in ``sample``."""
    directions = np.random.default_rng(seed).normal(size=(len(sample), CURVE_AXES, 1))

    def project(coords: np.ndarray) -> np.ndarray:
        # Sum axis by axis, since a matrix product may round differently from batch to batch.
        return sum(direction * axis for direction, axis in zip(directions, coords))

    bin_edges = np.sort(project(sample))

    @arrow_udf("binary")
    def encode_key(features: pa.Array) -> pa.Array:
        ranks = np.column_stack(
            list(map(np.searchsorted, bin_edges, project(vectors(features))))
        )
        levels = (256 * ranks // (bin_edges.shape[1] + 1)).astype(np.uint8)
        interleaved = np.packbits(
            np.unpackbits(levels[:, None], axis=1).reshape(len(levels), -1), axis=1
        )
        buffers = [None, pa.py_buffer(interleaved.tobytes())]
        return pa.Array.from_buffers(
            pa.binary(CURVE_AXES), len(interleaved), buffers
        ).cast(pa.binary())

    return encode_key("features")
