"""Jobs that compute distances and nearest neighbors for 2D points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from straypoint.jobs import sql
from straypoint.operators.locations import (
    Locations,
    distinct_locations,
    edges_with_ties,
)
from straypoint.operators.lof import (
    DEFAULT_K,
    compute_lrd,
    with_neighbor_lrd,
    with_reach_dist,
)
from straypoint.operators.neighbors import (
    distances_to,
    knn_join,
    neighbor_lists,
    reverse_lists,
    to_edges,
    with_self,
)
from straypoint.operators.profiles import all_distances, distance_profiles
from straypoint.plans.ordering import top_rows
from straypoint.plans.scratch import materialize, new_folder
from straypoint.sources.neighbor_files import read_neighbor_lists, write_neighbor_lists
from straypoint.sources.tables import Tables

# Reference points used by analysts: four cluster centers and the standard probe.
TARGETS = ((10.0, 10.0), (100.0, 100.0), (50.0, 50.0), (110.0, 5.0), (5.0, 100.0))


def target_distances(
    spark: SparkSession,
    tables_dir: str,
    *,
    targets: Sequence[Sequence[float]] = TARGETS,
) -> DataFrame:
    """Compute distances from a small set of targets to every point in one scan, without a join."""
    distances = distances_to(Tables(spark, tables_dir).points(), targets)
    return distances.selectExpr("target_no", "id AS point_id", "dist")


def target_distance_profiles(
    spark: SparkSession, tables_dir: str, distances_dir: str | None = None
) -> DataFrame:
    """Compute the minimum, maximum and mean distance from each probe to all points.

    If ``distances_dir`` is set, also write all pairwise distances there.
    """
    tables = Tables(spark, tables_dir)
    probes = tables.probes()
    points = tables.bare_points()
    if distances_dir:
        distances = all_distances(probes, points).withColumnRenamed("id", "probe_id")
        distances.write.parquet(distances_dir)
    return distance_profiles(probes, points).withColumnRenamed("id", "probe_id")


def knn_self_join(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Write the exact ``k`` nearest neighbors of every point as a reusable edge table."""
    path = f"{output_dir or new_folder(spark, 'output')}/edges"
    edges = to_edges(neighbor_lists(Tables(spark, tables_dir).bare_points(), k))
    edges = edges.withColumnRenamed("id", "point_id")
    edges.write.mode("overwrite").parquet(path)
    return spark.read.schema(edges.schema).parquet(path)


def knn_join_probes(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Return the ``k`` nearest reference points for each probe."""
    tables = Tables(spark, tables_dir)
    edges = to_edges(
        knn_join(tables.probes().select("id", "features"), tables.points(), k)
    )
    return edges.withColumnsRenamed({"id": "probe_id", "neighbor_id": "point_id"})


def knn_with_ties(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Return kNN edges, including all ties at the k-th distance instead of breaking ties by id."""
    edges = edges_with_ties(Tables(spark, tables_dir).bare_points(), k)
    return edges.withColumnRenamed("id", "point_id")


def tied_neighbors_by_location(
    spark: SparkSession, tables_dir: str, k: int = 3
) -> DataFrame:
    """Return the :func:`knn_with_ties` edges between distinct locations.

    The output stays small regardless of the number of duplicate points. Each location is identified
    by its lowest point id, and ``n_neighbors`` counts the neighbors at the destination location.
    """
    edges = Locations(Tables(spark, tables_dir).bare_points()).weighted_edges(
        k, "include"
    )
    return edges.toDF(
        "location_id", "neighbor_location_id", "dist", "neighbor_rank", "n_neighbors"
    )


def save_neighbor_lists(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, k: int = 3
) -> DataFrame:
    """Write neighbor lists as text, each starting with the point itself, and read them back."""
    path = f"{output_dir or new_folder(spark, 'output')}/kneighbors"
    neighbors = with_self(neighbor_lists(Tables(spark, tables_dir).bare_points(), k))
    write_neighbor_lists(neighbors, path, mode="overwrite")
    return read_neighbor_lists(spark, path, strict=False).withColumnRenamed(
        "id", "point_id"
    )


def reverse_neighbor_lists(
    spark: SparkSession, tables_dir: str, k: int = 20
) -> DataFrame:
    """Return each point's reverse nearest neighbors, which reveal hubs and antihubs."""
    return reverse_lists(
        neighbor_lists(Tables(spark, tables_dir).bare_points(), k)
    ).selectExpr(
        "id AS point_id",
        "bigint(size(neighbor_ids)) AS n_reverse",
        "neighbor_ids AS reverse_ids",
        "distances",
    )


def reverse_neighbor_counts(
    spark: SparkSession, tables_dir: str, k: int = 20
) -> DataFrame:
    """Count each point's reverse neighbors. Unlike lists, counts scale to hubs of any size."""
    neighbors = with_self(neighbor_lists(Tables(spark, tables_dir).bare_points(), k))
    neighbor_ids = neighbors.selectExpr("explode(neighbor_ids) AS point_id")
    return neighbor_ids.groupBy("point_id").agg(expr("count(*) - 1 AS n_reverse"))


def reachability_edges(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Return the per-edge reachability distance and neighbor density used to compute LOF."""
    neighbors = neighbor_lists(Tables(spark, tables_dir).bare_points(), k)
    n_points = neighbors.count()
    k_dists = neighbors.selectExpr("id", "array_max(distances) AS k_distance")
    reach_dists = materialize(
        with_reach_dist(to_edges(neighbors), k_dists, n_known=n_points)
    )
    return with_neighbor_lrd(
        reach_dists, compute_lrd(reach_dists), n_known=n_points
    ).selectExpr(
        "id AS point_id",
        "neighbor_id",
        "dist",
        "neighbor_k_distance",
        "reach_dist",
        "neighbor_lrd",
    )


def top_k_distance(
    spark: SparkSession, tables_dir: str, k: int = DEFAULT_K, n: int = 100
) -> DataFrame:
    """Return the ``n`` most isolated points, ranked by distance to their k-th neighbor."""
    neighbors = neighbor_lists(Tables(spark, tables_dir).points(), k).filter(
        "size(distances) > 0"
    )
    k_dists = neighbors.selectExpr(
        "id AS point_id", "x", "y", "array_max(distances) AS k_distance"
    )
    return top_rows(k_dists, n, [desc("k_distance"), "point_id"], "distance_rank")


def duplicate_piles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find locations with duplicate points and flag those that cause infinite densities."""
    return (
        distinct_locations(Tables(spark, tables_dir).bare_points())
        .filter("n_copies > 1")
        .selectExpr(
            "id AS first_id",
            "features[0] AS x",
            "features[1] AS y",
            "n_copies",
            *(f"n_copies > {k} AS infinite_at_{k}" for k in (3, DEFAULT_K)),
        )
    )


_EDGE_COLUMNS = "id AS point_id, neighbor_id, dist, neighbor_rank::INT AS neighbor_rank"
_TIED_EDGES = sql.edges(sql.POINTS, 3, order="dist", rank="rank")

TARGET_DISTANCES_SQL = f"""
SELECT target_no, id AS point_id, list_distance(features, [tx, ty]::DOUBLE[]) AS dist
FROM {sql.POINTS},
    (VALUES {", ".join(str((target_no, *coords)) for target_no, coords in enumerate(TARGETS))}) t(target_no, tx, ty)"""

KNN_SELF_JOIN_SQL = f"SELECT {_EDGE_COLUMNS} FROM {sql.edges(sql.POINTS, 50)}"

KNN_JOIN_PROBES_SQL = f"""
SELECT id AS probe_id, neighbor_id AS point_id, dist, neighbor_rank::INT AS neighbor_rank
FROM {sql.edges(sql.POINTS, 5, queries=sql.PROBES)}"""

KNN_WITH_TIES_SQL = f"SELECT {_EDGE_COLUMNS} FROM {_TIED_EDGES}"

TIED_NEIGHBORS_BY_LOCATION_SQL = f"""
WITH placed AS (SELECT id, min(id) OVER (PARTITION BY x, y) AS location_id FROM {sql.POINTS})
SELECT a.location_id, b.location_id AS neighbor_location_id, dist,
    neighbor_rank::INT AS neighbor_rank, count(*) AS n_neighbors
FROM {_TIED_EDGES} e JOIN placed a ON a.id = e.id JOIN placed b ON b.id = e.neighbor_id
WHERE a.id = a.location_id GROUP BY ALL"""

SAVE_NEIGHBOR_LISTS_SQL = f"""
SELECT id AS point_id, list(neighbor_id ORDER BY neighbor_rank) AS neighbor_ids,
    list(dist ORDER BY neighbor_rank) AS distances
FROM (FROM {sql.edges(sql.POINTS, 3)} UNION ALL SELECT grp, id, id, 0, 0 FROM {sql.POINTS})
GROUP BY id"""

REVERSE_NEIGHBOR_LISTS_SQL = f"""
SELECT p.id AS point_id, count(e.id) AS n_reverse,
    coalesce(list(e.id ORDER BY e.id) FILTER (e.id IS NOT NULL), []) AS reverse_ids,
    coalesce(list(dist ORDER BY e.id) FILTER (e.id IS NOT NULL), []) AS distances
FROM {sql.POINTS} p LEFT JOIN {sql.edges(sql.POINTS, 20)} e ON e.neighbor_id = p.id
GROUP BY p.id"""

REVERSE_NEIGHBOR_COUNTS_SQL = (
    f"SELECT point_id, n_reverse FROM ({REVERSE_NEIGHBOR_LISTS_SQL})"
)

REACHABILITY_EDGES_SQL = f"""
WITH graph AS MATERIALIZED {sql.edges(sql.POINTS, 3)},
reach AS (
    SELECT id AS point_id, neighbor_id, dist, neighbor_k_distance,
        greatest(dist, neighbor_k_distance) AS reach_dist
    FROM graph JOIN (
        SELECT id AS neighbor_id, max(dist) AS neighbor_k_distance FROM graph GROUP BY id
    ) USING (neighbor_id))
SELECT * FROM reach JOIN (
    SELECT point_id AS neighbor_id, 1 / avg(reach_dist) AS neighbor_lrd FROM reach GROUP BY point_id
) USING (neighbor_id)"""

TOP_K_DISTANCE_SQL = f"""
SELECT id AS point_id, x, y, k_distance,
    row_number() OVER (ORDER BY k_distance DESC, id)::INT AS distance_rank
FROM {sql.scores(sql.POINTS, 50)} WHERE k_distance IS NOT NULL QUALIFY distance_rank <= 100"""

DUPLICATE_PILES_SQL = f"""
SELECT min(id) AS first_id, x, y, count(*) AS n_copies,
    n_copies > 3 AS infinite_at_3, n_copies > 50 AS infinite_at_50
FROM {sql.POINTS} GROUP BY x, y HAVING n_copies > 1"""

# Computes the exact mean; the job's approximation may differ from it by a thousandth.
EXACT_DISTANCE_PROFILES = f"""
SELECT probe_id, count(dist) AS n_points, min(dist) AS min_dist, avg(dist) AS mean_dist,
    max(dist) AS max_dist, first(point_id ORDER BY round(dist, 9) DESC, point_id) AS farthest_id
FROM (
    SELECT a.id AS probe_id, b.id AS point_id, {sql.EUCLIDEAN} AS dist
    FROM {sql.PROBES} a LEFT JOIN {sql.POINTS} b ON true)
GROUP BY probe_id"""
