"""LOF scoring on deduplicated points, for definitions that treat all duplicates identically.

When ties are included, m duplicates are all neighbours of each other, producing m * (m - 1) edges.
Here each distinct location is a single node and edges are weighted by the duplicate count, so any
number of duplicates costs the same as a single point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    dense_rank,
    expr,
    least,
    lit,
    size,
)

from straypoint.functions.numbers import ratio
from straypoint.kernels.nearest import NeighborRule
from straypoint.operators.cells import CellIndex
from straypoint.operators.lof import (
    DEFAULT_K,
    compute_lrd,
    k_distances,
    local_outlier_factor,
    mean_neighbor_lrd,
    with_neighbor_lrd,
    with_reach_dist,
)
from straypoint.operators.neighbors import neighbor_lists, with_self
from straypoint.operators.search import NeighborSearch, prepare_for_search
from straypoint.plans.joins import join_within_groups, lookup_join
from straypoint.plans.limits import max_partitions
from straypoint.plans.scratch import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
)

COPIES_PER_CHUNK = 256


class Locations:
    """A point set deduplicated by feature vector.

    Attributes:
        table: ``features``, ``id`` (the minimum id at that location) and ``n_copies``.
    """

    def __init__(self, points: DataFrame):
        self._points = points
        self.table, metrics = materialize_with_metrics(
            distinct_locations(points), count=count("*"), dims=F.max(size("features"))
        )
        self.count = metrics["count"]
        self._dims = metrics["dims"] or 0

    def hand_to_copies(self, values: DataFrame | None = None) -> DataFrame:
        """Join ``location_id``, ``n_copies`` and per-location ``values`` onto the original points."""
        table = self.table
        if values is not None:
            table = join_within_groups(table, values, ["id"], how="left")
        return lookup_join(
            self._points,
            table.withColumnRenamed("id", "location_id"),
            ["features"],
            table_rows=self.count,
            table_width=self._dims + len(table.columns),
        ).drop("features")

    def weighted_edges(self, k: int, ties: str) -> DataFrame:
        """Return edges between locations, with the neighbour count at the target as ``weight``.

        A location with duplicates has a self-loop.
        """
        _check_ties(ties)
        lists = neighbor_lists(self.table, k, ties=ties, fetch=["n_copies"])
        return _weighted_edges(lists, k, ties)


def _check_ties(ties: str) -> None:
    if ties not in ("include", "distinct"):
        raise ValueError(f"ties must be 'include' or 'distinct', not {ties!r}")


def _weighted_edges(lists: DataFrame, k: int, ties: str) -> DataFrame:
    """Build weighted edges to the ``k`` nearest points from lists fetched with ``n_copies``."""
    edges = (
        with_self(lists)
        .withColumn("weights", expr("array(n_copies - 1) || neighbor_n_copies"))
        .selectExpr("*", "posexplode(neighbor_ids) AS (place, neighbor_id)")
        .selectExpr(
            "id",
            "neighbor_id",
            "place",
            "distances[place] dist",
            "weights[place] weight",
        )
        .filter("weight > 0")
    )
    if ties == "first":
        n_preceding = F.sum("weight").over(
            Window.partitionBy("id").orderBy("place")
        ) - col("weight")
        capped_weight = least("weight", k - n_preceding).alias("weight")
        return edges.select("id", "neighbor_id", "dist", capped_weight).filter(
            "weight > 0"
        )
    dist_window = Window.partitionBy("id").orderBy("dist")
    if ties == "distinct":
        rank = dense_rank().over(dist_window)
    else:
        tie_window = dist_window.rangeBetween(Window.currentRow, Window.currentRow)
        rank = F.sum("weight").over(dist_window) - F.sum("weight").over(tie_window) + 1
    return (
        edges.withColumn("neighbor_rank", rank)
        .filter(col("neighbor_rank") <= k)
        .selectExpr("id", "neighbor_id", "dist", "int(neighbor_rank)", "weight")
    )


def _score_with_copies(points: DataFrame, k: int, ties: str, eps: float) -> DataFrame:
    """Return ``id, n_neighbors, k_distance, lrd, lof`` for points weighted by ``n_copies``.

    A cell's interior points are scored in the task that finds their neighbours, so edges are built
    only for points near a border. Points without neighbours are omitted.
    """
    rule = NeighborRule(ties=ties)
    index = CellIndex(
        prepare_for_search(points, k, rule), "k", fold_piles=ties == "first"
    )
    search = NeighborSearch(index, rule, fetched=["n_copies"])
    partial_scores, _ = search.own_points(eps=eps, keep_lists=False, copies="n_copies")
    scores = partial_scores.filter("neighbor_lrd IS NOT NULL").selectExpr(
        "id", "bigint(n_neighbors) AS n_neighbors", "k_distance", "lrd", "neighbor_lrd"
    )
    pending = partial_scores.filter("neighbor_lrd IS NULL")
    edges, n_edges = materialize_counted(_weighted_edges(pending, k, ties))
    if n_edges:
        k_dists = materialize(k_distances(edges))
        size_hint = {"n_known": index.n_points}
        reach_edges = with_reach_dist(
            edges, k_dists.union(scores.select(k_dists.columns)), **size_hint
        )
        lrd = materialize(compute_lrd(reach_edges, eps=eps))
        lrd_edges = with_neighbor_lrd(
            edges, lrd.union(scores.select(lrd.columns)), **size_hint
        )
        border_scores = join_within_groups(
            join_within_groups(k_dists, lrd, ["id"]),
            mean_neighbor_lrd(lrd_edges),
            ["id"],
        )
        scores = scores.unionByName(border_scores)
    return index.unfold(
        scores.withColumn("lof", ratio("neighbor_lrd", "lrd")).drop("neighbor_lrd")
    )


def distinct_locations(points: DataFrame) -> DataFrame:
    return points.groupBy("features").agg(
        F.min("id").alias("id"), count("*").alias("n_copies")
    )


def lof_by_location(points: DataFrame, k: int) -> DataFrame:
    """Score each distinct location as a single point and join the scores back to its duplicates."""
    locations = Locations(points)
    return locations.hand_to_copies(
        local_outlier_factor(locations.table.drop("n_copies"), k)
    )


def lof_with_ties(
    points: DataFrame, k: int, ties: str = "include", eps: float = 0.0
) -> DataFrame:
    """Compute LOF scores and neighbourhood sizes (``n_neighbors``) without breaking ties by id.

    ``include`` keeps all points tied with the k-th neighbour, as in the original paper. ``distinct``
    keeps all points within the k smallest distinct distances, so duplicates get finite scores.
    """
    _check_ties(ties)
    locations = Locations(points)
    scores = _score_with_copies(locations.table, k, ties, eps)
    return locations.hand_to_copies(scores).fillna({"n_neighbors": 0})


def weighted_lof(
    points: DataFrame, weight_col: str = "weight", k: int = DEFAULT_K, eps: float = 0.0
) -> DataFrame:
    """Compute LOF scores as if each row were repeated the number of times given in ``weight_col``.

    Replaces ``features`` with ``k_distance``, ``lrd`` and ``lof``. Rows whose weight is null or
    below 1 are dropped. The cost is independent of the weights.
    """
    points = points.filter(col(weight_col) >= 1)
    n_copies = least(col(weight_col), lit(k + 1)).cast("long").alias("n_copies")
    scores = _score_with_copies(
        points.select("id", "features", n_copies), k, "first", eps
    )
    return join_within_groups(
        points.drop("features"), scores.drop("n_neighbors"), ["id"], how="left"
    )


def edges_with_ties(points: DataFrame, k: int, ties: str = "include") -> DataFrame:
    """Return one edge per point and neighbour, including ties.

    The output is quadratic in the number of duplicates per location, so prefer
    :meth:`Locations.weighted_edges` for heavily duplicated data. Duplicates are joined in chunks
    to spread each location's output across all tasks and avoid skew.
    """
    locations = Locations(points)
    n_chunks = f"ceil(n_copies / {COPIES_PER_CHUNK})"
    chunks, metrics = materialize_with_metrics(
        locations.hand_to_copies()
        .groupBy("location_id", expr(f"pmod(xxhash64(id), {n_chunks})").alias("chunk"))
        .agg(collect_list("id").alias("ids")),
        n_points=expr("coalesce(sum(size(ids)), 0)"),
    )

    def join_chunks(edges: DataFrame, join_key: str) -> DataFrame:
        lookup = chunks.selectExpr(
            f"location_id AS {join_key}", f"ids AS {join_key}_chunk"
        )
        return lookup_join(edges, lookup, [join_key], table_rows=metrics["n_points"])

    n_partitions = max_partitions(points.sparkSession)
    chunked_edges = join_chunks(materialize(locations.weighted_edges(k, ties)), "id")
    return (
        join_chunks(
            chunked_edges.repartition(n_partitions, array_min("id_chunk")),
            "neighbor_id",
        )
        .selectExpr(
            "explode(id_chunk) AS id", "neighbor_id_chunk", "dist", "neighbor_rank"
        )
        .selectExpr(
            "id", "explode(neighbor_id_chunk) AS neighbor_id", "dist", "neighbor_rank"
        )
        .filter("id != neighbor_id")
    )
