"""Distances between vectors and their predecessors. Long sequences run in parallel blocks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    desc,
    expr,
    isnull,
    lag,
    least,
    lit,
    posexplode,
    struct,
)

from straypoint.functions.numbers import (
    SCORE_DECIMALS,
    round_distance,
    deterministic_uniform,
)
from straypoint.functions.vectors import all_finite, euclidean_distance
from straypoint.kernels.columns import vectors, with_columns
from straypoint.kernels.metric import Metric
from straypoint.kernels.stretches import (
    MATCH_SCHEMA,
    CHUNK_SCHEMA,
    best_matches,
    cut_pieces,
)
from straypoint.operators.cells import WHOLE_GROUP
from straypoint.plans.joins import join_within_groups, lookup_join
from straypoint.plans.ordering import split_into_overlapping_blocks, top_rows
from straypoint.plans.scratch import materialize, materialize_counted
from straypoint.plans.tiles import group_by_tile, meet_in_tiles

# Each subsequence searches its own block first, then batches of its group that grow by this factor.
BLOCK_ROWS, SHARE_GROWTH = 4096, 16
# Number of query subsequences and reference chunks per tile.
TILE_STRETCHES, TILE_PIECES = 8192, 256

_ROUNDED = Metric(decimals=SCORE_DECIMALS)


def with_step_distance(
    points: DataFrame, order: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add ``previous_id`` and the ``dist`` to that point; both are null for a group's first row."""
    block_window = Window.partitionBy(*by, "block").orderBy("position")
    return (
        split_into_overlapping_blocks(points, order, by, overlap=1)
        .withColumn("previous", lag(struct("id", "features")).over(block_window))
        .filter("NOT is_context")
        .select(
            *points.columns,
            col("previous.id").alias("previous_id"),
            euclidean_distance("features", "previous.features").alias("dist"),
        )
    )


def trailing_neighbors(
    points: DataFrame, order: Sequence[str], by: Sequence[str], history: int, k: int
) -> DataFrame:
    """Compare each point with a trailing window of up to ``history`` points in its group.

    Replaces ``features`` with ``n_history``, ``nearest_id`` and ``k_distance``, the distance to the
    k-th nearest neighbour in the window. The last two are null where the history is too short.
    """
    if not 1 <= k <= history:
        raise ValueError("k must be at least 1 and at most the length of the history")
    passthrough_cols = [name for name in points.columns if name != "features"]

    def find_block_neighbors(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        features = vectors(block["features"])
        ids = block["id"].to_numpy()
        n_history = np.minimum(np.arange(len(ids), dtype=np.int32), history)

        def get_lags(values: np.ndarray) -> np.ndarray:
            return sliding_window_view(np.pad(values, (history, 0)), history)[:-1]

        with np.errstate(over="ignore"):
            distances = np.sqrt(
                Metric().total(get_lags(axis) - axis[:, None] for axis in features)
            )
        is_valid = np.arange(history, 0, -1) <= n_history[:, None]
        distances[~is_valid] = np.inf
        is_nearest = is_valid & (distances == distances.min(axis=1, keepdims=True))
        nearest_id = get_lags(ids).min(
            axis=1, where=is_nearest, initial=np.iinfo(np.int64).max
        )
        k_distance = np.partition(distances, k - 1, axis=1)[:, k - 1]
        result = with_columns(
            block,
            passthrough_cols,
            n_history=n_history,
            nearest_id=pa.array(nearest_id, mask=n_history == 0),
            k_distance=pa.array(k_distance, mask=n_history < k),
        )
        return result.filter(~block["is_context"].to_numpy())

    schema = points.select(passthrough_cols).schema.toDDL()
    return (
        split_into_overlapping_blocks(points, order, by, overlap=history)
        .groupBy(*by, "block")
        .applyInArrow(
            find_block_neighbors,
            f"{schema}, n_history int, nearest_id bigint, k_distance double",
        )
    )


def matrix_profile(
    points: DataFrame,
    order: Sequence[str],
    by: Sequence[str],
    length: int,
    n_picks: int | None = None,
) -> DataFrame:
    """Compute the matrix profile: the nearest neighbour of each subsequence of ``length`` points.

    Returns each subsequence's ``position`` in its group, its ``first_id`` and ``last_id``, and the
    ``dist`` and first id (``match_id``) of the nearest non-overlapping subsequence. Distances are
    rounded for comparison, and ties go to the earlier match. Unmatched subsequences are omitted.

    Args:
        n_picks: prune a subsequence as soon as it has a match too close for :func:`top_discords`
            to rank it in the top ``n_picks`` (Yankov, Keogh and Rebbapragada, ICDM 2007). The top
            discords remain exact, and the cost usually drops from quadratic to linear.
    """
    if length < 1:
        raise ValueError(f"length must be at least 1, not {length}")
    sequences = _Sequences(points, order, by, length)
    queries = sequences.stretches()
    resolved = queries.limit(0)
    for batch in sequences.growing_shares():
        if n_picks:
            resolved, queries = sequences.contenders(
                resolved, queries, _n_candidates(n_picks, length)
            )
        queries = sequences.matched(queries, batch)
    return (
        resolved.unionByName(queries)
        .filter("match IS NOT NULL")
        .selectExpr(
            *by, "id AS position", "first_id", "last_id", "match.dist", "match.match_id"
        )
    )


class _Sequences:
    """Ordered groups, split into chunks (``pieces``) for subsequence nearest-neighbour search.

    A subsequence's ``id`` is its position. Its ``radius`` is an upper bound on the distance to its
    nearest ``match``.
    """

    def __init__(
        self, points: DataFrame, order: Sequence[str], by: Sequence[str], length: int
    ):
        self.by, self.length = list(by), length
        self._group = [points.select(name).schema.toDDL() for name in by]
        group_stats = points.groupBy(*by).agg(
            expr("count(*) AS n_points"),
            expr("min(size(features)) = greatest(max(size(features)), 1) AS is_even"),
            bool_and(all_finite("features")).alias("is_finite"),
        )
        n_points, self.longest, n_invalid = group_stats.selectExpr(
            "nvl(sum(n_points), 0)",
            "nvl(max(n_points), 0)",
            "count_if(!is_even OR !is_finite)",
        ).first()
        if n_invalid:
            raise ValueError(
                "features must be finite, not empty, and equally long in each group"
            )
        blocks = split_into_overlapping_blocks(
            points, order, by, length - 1, BLOCK_ROWS
        ).selectExpr(
            *(
                *by,
                f"{WHOLE_GROUP} AS cell",
                "block AS tile",
                "position",
                "bigint(id) AS id",
            ),
            "CAST(features AS array<double>) AS features",
        )
        self.pieces = materialize(
            self._apply(group_by_tile(blocks, by, n_points), cut_pieces, CHUNK_SCHEMA)
        )

    def stretches(self) -> DataFrame:
        dims = "int(size(features) div size(point_ids))"
        return self.pieces.selectExpr(
            "*", "posexplode(radii) AS (step, radius)"
        ).selectExpr(
            *(*self.by, "id + step AS id", "point_ids[step] AS first_id"),
            f"point_ids[step + {self.length - 1}] AS last_id",
            f"slice(features, 1 + step * {dims}, {self.length} * {dims}) AS features",
            *("radius", f"CAST(NULL AS struct<{MATCH_SCHEMA}>) AS match"),
        )

    def growing_shares(self) -> list[DataFrame]:
        """Split the chunks pseudo-randomly into disjoint batches of increasing size."""
        fractions = [1.0]
        random_value = deterministic_uniform("id", lit("shares"))
        while fractions[-1] * self.longest > 2 * SHARE_GROWTH * BLOCK_ROWS:
            fractions.append(fractions[-1] / SHARE_GROWTH)
        rounds_left = sum(
            ((random_value < fraction).cast("int") for fraction in fractions[1:]),
            lit(0),
        )
        return [
            self.pieces.filter(rounds_left == n)
            for n in reversed(range(len(fractions)))
        ]

    def matched(self, queries: DataFrame, pieces: DataFrame) -> DataFrame:
        """Search the given chunks and update each query's best ``match`` and ``radius``."""
        sides = queries.select(*self.by, "id", "features", "radius"), pieces.drop(
            "radii"
        )
        sides = (side.withColumn("cell", lit(WHOLE_GROUP)) for side in sides)
        tiles = meet_in_tiles(*sides, self.by, TILE_STRETCHES, TILE_PIECES)
        tile_matches = self._apply(tiles, best_matches, f"id bigint, {MATCH_SCHEMA}")
        match = struct(tile_matches.drop(*self.by, "id").columns)
        nearest = tile_matches.groupBy(*self.by, "id").agg(F.min(match).alias("found"))
        updates = {
            "match": least("match", "found"),
            "radius": least("radius", "found.radius"),
        }
        joined = join_within_groups(queries, nearest, ["id"], self.by, "left")
        return materialize(joined.withColumns(updates).drop("found"))

    def contenders(
        self, resolved: DataFrame, queries: DataFrame, n: int
    ) -> tuple[DataFrame, DataFrame]:
        """Resolve the largest-radius queries, then prune any that cannot rank in the top ``n``."""
        keys = [*self.by, "id"]
        radius_desc = [desc("radius"), "id"]
        seed_keys = top_rows(
            queries.select(*keys, "radius"), 2 * n, radius_desc, "place", self.by
        )
        seed_keys, n_seeds = materialize_counted(seed_keys.select(keys))
        seeds, remaining = (
            lookup_join(queries, seed_keys, ["id"], self.by, how, table_rows=n_seeds)
            for how in ("left_semi", "left_anti")
        )
        resolved = resolved.unionByName(self.matched(materialize(seeds), self.pieces))
        ranked = top_rows(
            resolved.filter("match IS NOT NULL"), n, radius_desc, "place", self.by
        )
        sort_key = struct((-col("radius")).alias("closeness"), "id")
        cutoffs = ranked.filter(col("place") == n).select(
            *self.by, "place", sort_key.alias("bar")
        )
        remaining = lookup_join(
            remaining.withColumn("place", lit(n)), cutoffs, ["place"], self.by, "left"
        )
        candidates = remaining.filter(isnull("bar") | (sort_key < col("bar")))
        return resolved, materialize(candidates.drop("place", "bar"))

    def _apply(self, tiles: GroupedData, kernel: Callable, schema: str) -> DataFrame:
        kernel_args = self.by, self.length, _ROUNDED
        schema = ", ".join([*self._group, schema])
        return tiles.applyInArrow(lambda tile: kernel(tile, *kernel_args), schema)


def _n_candidates(n_picks: int, length: int) -> int:
    """Return how many top candidates suffice: a discord excludes under 2 * length subsequences."""
    return n_picks * (2 * length - 1)


def top_discords(
    matches: DataFrame, by: Sequence[str], length: int, n: int
) -> DataFrame:
    """Return each group's top ``n`` non-overlapping discords from a :func:`matrix_profile`.

    Discords are selected greedily by descending match distance, with ties broken by position, and
    numbered from 1 in ``stretch_rank``.
    """
    order = [round_distance("dist").desc(), "position"]
    candidates = top_rows(matches, _n_candidates(n, length), order, "place", by)
    value_cols = ", ".join(f"`{name}`" for name in matches.columns if name not in by)
    ranked = expr(f"sort_array(collect_list(struct(place, {value_cols}))) AS ranked")
    overlap_sql = (
        f"exists(picks, pick -> abs(pick.position - next.position) < {length})"
    )
    discords_sql = f"""aggregate(ranked, slice(ranked, 1, 0),
        (picks, next) -> if(size(picks) = {n} OR {overlap_sql}, picks, picks || array(next)))"""
    return (
        candidates.groupBy(*by)
        .agg(ranked)
        .select(*by, posexplode(expr(discords_sql)))
        .select(*by, (col("pos") + 1).alias("stretch_rank"), "col.*")
        .drop("place")
    )
