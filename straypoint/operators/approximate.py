"""Approximate neighbour search and LOF scoring with a configurable accuracy/cost trade-off."""

from __future__ import annotations

import itertools
import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrow_udf,
    col,
    count_if,
    expr,
    lit,
    percentile_approx,
    xxhash64,
)

from straypoint.functions.numbers import (
    exceeds_threshold,
    round_to_single_precision,
    deterministic_uniform,
)
from straypoint.kernels.cell_search import TileSearch
from straypoint.kernels.centres import find_nearest_centroids
from straypoint.kernels.columns import build_list_column, vectors
from straypoint.kernels.nearest import NeighborRule
from straypoint.kernels.probes import PROBE_RESULT_SCHEMA, probe_tile
from straypoint.kernels.sample_scores import compute_resolved_scores
from straypoint.operators.cells import CellIndex
from straypoint.operators.descent import NNDescent, BudgetExceededError
from straypoint.operators.lof import (
    compute_lrd,
    compute_lof,
    score_edges,
    with_reach_dist,
)
from straypoint.operators.neighbors import to_edges
from straypoint.operators.search import (
    NeighborSearch,
    merge_partial_lists,
    prepare_for_search,
)
from straypoint.plans.joins import join_within_groups, lookup_join
from straypoint.plans.limits import Limits, core_count
from straypoint.plans.ordering import top_rows
from straypoint.plans.scratch import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
    materialize_result,
)
from straypoint.plans.tiles import group_by_tile, meet_in_tiles

ROWS_PER_CENTRE = 2048
# Limit on the number of coordinate values on each side (queries or points) of a tile.
SIDE_VALUES = 1 << 22
MIN_CENTRES = 16
TRAINING_ROWS_PER_CENTRE = 128
TRAINING_PASSES = 2
CALIBRATION_QUERIES = 500
# Reduce the allowed miss rate by this fraction to account for sampling error.
RECALL_MARGIN = 0.2
# NN-descent has stalled if a round gains at most this fraction of min(recall, 1 - recall).
LEAST_GAIN = 0.15


def approximate_neighbor_lists(
    points: DataFrame, k: int, recall: float = 0.9
) -> DataFrame:
    """Find approximate ``k`` nearest neighbours of high-dimensional points at a target ``recall``.

    NN-descent refines the lists until they reach the target recall, measured against an exact
    search of a sample. The cost is nearly linear on data with any structure. If NN-descent stalls,
    or would shuffle more vectors than :func:`probed_neighbor_lists`, the search falls back to that
    method, which reaches the target recall on any data. All lists are full-length, distances are
    exact, and results are deterministic.
    """
    return _run_nn_descent(
        _CellProbeSearch(prepare_for_search(points.select("id", "features"), k), k),
        recall,
    )


def estimate_lof_by_descent(
    points: DataFrame,
    k: int,
    *,
    eps: float = 0.0,
    recall: float = 0.95,
    up_to_lof: float = 1.25,
) -> DataFrame:
    """Return ``id`` and the estimated Euclidean ``lof`` for high-dimensional points.

    Scores are computed from approximate neighbour lists. These are least accurate for outliers,
    which have few reverse neighbours, so points scoring above ``up_to_lof`` get exact lists and all
    points are then rescored. The exact lists need a tiled brute-force search; the remaining cost is
    that of :func:`approximate_neighbor_lists`. A point with no neighbours gets a null score.
    Results are deterministic.
    """
    search = _CellProbeSearch(prepare_for_search(points.select("id", "features"), k), k)
    lists = materialize(_run_nn_descent(search, recall))
    scores = materialize(score_edges(to_edges(lists), eps=eps))
    candidates, n_candidates = materialize_counted(
        scores.filter(exceeds_threshold("lof", up_to_lof)).select("id")
    )
    if n_candidates:
        exact_lists = search.exact_lists(
            lookup_join(search.points, candidates, ["id"], table_rows=n_candidates)
        )
        approx_lists = lookup_join(
            lists, candidates, ["id"], how="left_anti", table_rows=n_candidates
        )
        scores = score_edges(
            to_edges(materialize(approx_lists.unionByName(exact_lists))), eps=eps
        )
    scores = scores.select("id", round_to_single_precision("lof").alias("lof"))
    return join_within_groups(search.points.select("id"), scores, ["id"], how="left")


def _run_nn_descent(search: _CellProbeSearch, recall: float) -> DataFrame:
    if search.n_points < 2:
        return search.no_lists(search.points).drop("k")

    spark, k = search.points.sparkSession, search.k
    # Allow as many shuffled vectors as probing would need, and at least as many as fit in one task.
    budget = max(
        search.n_bundles * search.n_points, Limits.of(spark).task_values // search.dims
    )
    descent = NNDescent.over(search.points, search.n_points, _width(k), budget)
    sample = _sample(search.points, CALIBRATION_QUERIES, search.n_points, "trial")
    ground_truth = search.exact_lists(sample).selectExpr(
        "id", "array_max(distances) AS true_reach"
    )
    ground_truth, n_sampled = materialize_counted(ground_truth)
    edges = materialize_result(spark, descent.first_edges)
    current_recall = 0.0
    for iteration in itertools.count():
        top_k_edges = edges.filter(col("neighbor_rank") <= k)
        sample_edges = lookup_join(
            top_k_edges, ground_truth, ["id"], table_rows=n_sampled
        )
        prev_recall, (current_recall,) = (
            current_recall,
            sample_edges.selectExpr("avg(int(dist <= true_reach))").first(),
        )
        if current_recall >= recall + (1 - recall) * RECALL_MARGIN:
            return _edges_to_lists(top_k_edges)
        if iteration and current_recall - prev_recall <= LEAST_GAIN * min(
            prev_recall, 1 - prev_recall
        ):
            return _probed_lists(search, recall)
        try:
            edges = materialize_result(
                spark, partial(descent.improved, edges, iteration)
            )
        except BudgetExceededError:
            return _probed_lists(search, recall)


def _width(k: int) -> int:
    """Return the NN-descent list size, which must exceed ``k`` to yield enough candidates."""
    return max(k + k // 2, 16)


def _edges_to_lists(edges: DataFrame) -> DataFrame:
    entries = expr("sort_array(collect_list(struct(dist, neighbor_id))) AS entries")
    lists = (
        edges.groupBy("id")
        .agg(entries)
        .select("id", "entries.neighbor_id", "entries.dist")
    )
    return lists.toDF("id", "neighbor_ids", "distances")


def probed_neighbor_lists(points: DataFrame, k: int, recall: float = 0.9) -> DataFrame:
    """Like :func:`approximate_neighbor_lists`, for data that is known to have little structure.

    Each point is assigned to its nearest centroid and probes the cells of the closest centroids.
    The probe count is the smallest that reaches the target recall on a sample. A point searches
    its own cell first, so other cells only return candidates that improve on that result.
    """
    search = _CellProbeSearch(prepare_for_search(points.select("id", "features"), k), k)
    if not search.n_points:
        return search.no_lists(search.points).drop("k")
    return _probed_lists(search, recall)


def _probed_lists(search: _CellProbeSearch, recall: float) -> DataFrame:
    spark, k = search.points.sparkSession, search.k
    centres = _train_centres(search.points, search.n_points, search.n_centres)
    nearest_cell = _nearest_centres(spark, centres, 1)
    indexed_points = materialize(search.choosable.withColumn("cell", nearest_cell[0]))
    lists = search.visit(
        search.no_lists(search.points), search.points, nearest_cell, 1, indexed_points
    )
    if (
        n_extra_probes := _estimate_probe_count(search, indexed_points, centres, recall)
        - 1
    ):
        lists = materialize(lists)
        radii = lists.selectExpr(
            "id", "nvl(get(distances, k - 1), double('Infinity')) AS radius"
        )
        extra_cells = F.slice(
            _nearest_centres(spark, centres, n_extra_probes + 1), 2, n_extra_probes
        )
        queries = join_within_groups(search.points.drop("radius"), radii, ["id"])
        lists = search.visit(
            lists, queries, extra_cells, n_extra_probes, indexed_points
        )

    is_incomplete = F.size("neighbor_ids") < min(k, search.n_points - 1)
    lists, metrics = materialize_with_metrics(
        lists.drop("k"), n_short=count_if(is_incomplete)
    )
    if not metrics["n_short"]:
        return lists
    incomplete_ids = lists.filter(is_incomplete).select("id")
    incomplete_queries = lookup_join(
        search.points, incomplete_ids, ["id"], table_rows=metrics["n_short"]
    )
    return lists.filter(~is_incomplete).unionByName(
        search.exact_lists(incomplete_queries)
    )


class _CellProbeSearch:
    """Neighbour search in which the caller specifies the cells that each query probes."""

    def __init__(self, points: DataFrame, k: int):
        self.k = k
        self.points, metrics = materialize_with_metrics(
            points.withColumn("radius", lit(np.inf)),
            n_points=F.count("*"),
            dims=expr("coalesce(max(size(features)), 1)"),
        )
        self.n_points = metrics["n_points"]
        self.dims = metrics["dims"]
        limits = Limits.of(points.sparkSession)
        max_rows = min(limits.task_rows(self.dims, k), SIDE_VALUES // self.dims + 1)
        self._side = min(limits.cell_rows, max_rows)
        self._cells_per_bundle = max(3 * self._side // (4 * ROWS_PER_CENTRE), 1)
        # Keep only the first k + 1 duplicates of each vector. The rest lose every tie-break and
        # would make a cell's cost quadratic in the number of duplicates.
        candidates = top_rows(self.points, k + 1, ["id"], "copy_no", ["features"])
        self.choosable = materialize(candidates.select("id", "features"))

    @property
    def n_centres(self) -> int:
        max_centres = Limits.of(self.points.sparkSession).tree_bytes // (8 * self.dims)
        return max(MIN_CENTRES, min(self.n_points // ROWS_PER_CENTRE, max_centres))

    @property
    def n_bundles(self) -> int:
        return math.ceil(self.n_centres / self._cells_per_bundle)

    @staticmethod
    def no_lists(queries: DataFrame) -> DataFrame:
        ids, distances = (
            array().cast(f"array<{dtype}>") for dtype in ("bigint", "double")
        )
        return queries.select(
            "id", "k", ids.alias("neighbor_ids"), distances.alias("distances")
        )

    def visit(
        self,
        lists: DataFrame,
        queries: DataFrame,
        cells: Column,
        n_cells: int,
        indexed_points: DataFrame,
    ) -> DataFrame:
        """Probe each query's cells and merge neighbours within its ``radius`` into its list.

        Cells are bundled to fill a tile, so a query is shuffled once per bundle, not once per cell.
        """
        bundle_size = self._cells_per_bundle
        bundle_expr = f"explode(array_distinct(transform(centres, c -> int(c div {bundle_size}))))"
        probes = (
            queries.withColumn("centres", cells)
            .withColumn("cell", expr(bundle_expr))
            .withColumn(
                "centres", expr(f"filter(centres, c -> c div {bundle_size} = cell)")
            )
        )
        points = indexed_points.selectExpr(
            "id", "features", "cell centre", f"int(cell div {bundle_size}) cell"
        )
        rows_per_core = max(
            self.n_points // core_count(queries.sparkSession), ROWS_PER_CENTRE
        )
        tiles = meet_in_tiles(
            probes, points, [], min(self._side, rows_per_core), self._side
        )
        probe_results = tiles.applyInArrow(probe_tile, PROBE_RESULT_SCHEMA)
        max_tiles = min(n_cells, self.n_bundles) + self.n_points // self._side
        return merge_partial_lists(
            lists, probe_results, TileSearch(NeighborRule(), ["id"]), max_tiles
        )

    def exact_lists(self, queries: DataFrame) -> DataFrame:
        single_cell_points = self.choosable.withColumn("cell", lit(0))
        return self.visit(
            self.no_lists(queries), queries, lit([0]), 1, single_cell_points
        ).drop("k")


def _estimate_probe_count(
    search: _CellProbeSearch,
    indexed_points: DataFrame,
    centres: np.ndarray,
    recall: float,
) -> int:
    """Estimate from a sample how many cells a query must probe to reach the target recall."""
    sample = _sample(search.points, CALIBRATION_QUERIES, search.n_points, "trial")
    sample, n_sampled = materialize_counted(sample)
    true_edges = to_edges(search.exact_lists(sample)).select("id", "neighbor_id")
    assignments = indexed_points.selectExpr("id AS neighbor_id", "cell")
    neighbor_cells = lookup_join(
        assignments, true_edges, ["neighbor_id"], table_rows=n_sampled * search.k
    )
    cells_by_distance = _nearest_centres(
        indexed_points.sparkSession, centres, centres.shape[1]
    ).alias("cells")
    probe_count = percentile_approx(array_position("cells", col("cell")), recall)
    ranked = join_within_groups(
        neighbor_cells, sample.select("id", cells_by_distance), ["id"]
    )
    return ranked.agg(probe_count).first()[0] or 1


def _sample(points: DataFrame, size: int, n_points: int, salt: str) -> DataFrame:
    return points.filter(_is_sampled(size, n_points, salt))


def _is_sampled(size: int, n_points: int, salt: str) -> Column:
    return deterministic_uniform("id", lit(salt)) < size / n_points


def _train_centres(points: DataFrame, n_points: int, n_centres: int) -> np.ndarray:
    sample = _sample(points, TRAINING_ROWS_PER_CENTRE * n_centres, n_points, "training")
    seed_points = sample.orderBy(xxhash64("id"), "id").limit(n_centres).toArrow()
    centres = vectors(seed_points["features"]).copy()
    for _ in range(TRAINING_PASSES):
        means = (
            sample.withColumn(
                "cell", _nearest_centres(points.sparkSession, centres, 1)[0]
            )
            .selectExpr("cell", "posexplode(features) AS (axis, value)")
            .groupBy("axis", "cell")
            .avg("value")
            .toArrow()
        )
        axes, cells, values = (values.to_numpy() for values in means.columns)
        centres = centres.copy()
        centres[axes, cells] = values
    return centres


def _nearest_centres(spark: SparkSession, centres: np.ndarray, count: int) -> Column:
    broadcast_centres = spark.sparkContext.broadcast(centres)

    @arrow_udf("array<int>")
    def find_nearest_cells(features: pa.Array) -> pa.Array:
        cells = find_nearest_centroids(
            vectors(features), broadcast_centres.value, count
        ).astype(np.int32)
        return build_list_column(cells.ravel(), np.full(len(cells), count))

    return find_nearest_cells("features")


def sample_size_for(error: float, n_points: int, alpha: float = 1e-3) -> int:
    """Return the sample size to estimate a proportion within ``error`` at confidence ``1 - alpha``.

    Uses Serfling's bound, the analogue of Hoeffding's for sampling without replacement.
    """
    if not 0 < error < 1:
        raise ValueError(f"error must lie between 0 and 1, not {error}")
    hoeffding_size = math.log(2 / alpha) / (2 * error**2)
    return math.ceil(hoeffding_size * (n_points + 1) / (hoeffding_size + n_points))


def lof_of_sample(
    points: DataFrame, k: int, error: float, eps: float = 0.0
) -> tuple[DataFrame, int]:
    """Return exact LOF scores for a uniform sample, along with the total point count.

    The sample is sized to estimate any proportion within ``error``. A score depends only on a
    point's three-hop neighbourhood, so the search is limited to that and does not grow with the
    table. Neighbourhoods contained in one cell are scored without shuffling their lists.
    """
    points = points.select("id", "features")
    index = CellIndex(prepare_for_search(points, k), "k")
    cell_map = index.cell_map
    n_points = max(index.n_points, 1)
    in_sample = _is_sampled(sample_size_for(error, n_points), n_points, "estimate")

    def score_tile(tile: pa.Table) -> pa.Table:
        return compute_resolved_scores(tile, cell_map, k, eps)

    tiles = group_by_tile(index.points.withColumn("is_drawn", in_sample), [], n_points)
    scores, n_scores = materialize_counted(
        tiles.applyInArrow(score_tile, "id bigint, lof double")
    )
    unscored = lookup_join(
        points.filter(in_sample), scores, ["id"], how="left_anti", table_rows=n_scores
    )
    unscored, n_unscored = materialize_counted(unscored)
    if n_unscored:
        scores = scores.union(
            _scores_across_cells(unscored, points, NeighborSearch(index), k, eps)
        )
    return scores, index.n_points


def _scores_across_cells(
    sample: DataFrame, points: DataFrame, search: NeighborSearch, k: int, eps: float
) -> DataFrame:
    """Compute LOF for sampled points whose neighbourhoods span multiple cells.

    One-hop neighbours need densities, while two-hop neighbours only need k-distances.
    """

    def expand_one_hop(lists: DataFrame) -> DataFrame:
        neighbor_ids = lists.selectExpr("explode(neighbor_ids) AS id").distinct()
        unvisited_ids = join_within_groups(
            neighbor_ids, lists.select("id"), ["id"], how="left_anti"
        )
        queries = lookup_join(points, unvisited_ids, ["id"])
        return lists.unionByName(search.lists_for(queries, k, skip_self=True))

    sample_lists = search.lists_for(sample, k, skip_self=True)
    one_hop_lists = expand_one_hop(sample_lists)
    k_distances = expand_one_hop(one_hop_lists).select(
        "id", array_max("distances").alias("k_distance")
    )
    reach_edges = with_reach_dist(to_edges(one_hop_lists), k_distances)
    lrd, n_densities = materialize_counted(compute_lrd(reach_edges, eps=eps))
    return compute_lof(to_edges(sample_lists), lrd, n_points=n_densities).select(
        "id", "lof"
    )
