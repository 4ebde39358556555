"""Jobs that iterate on the neighbor graph to find clusters and masked outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from straypoint.jobs import sql
from straypoint.operators.changes import peel
from straypoint.operators.decisions import AUTO_THRESHOLD, is_outlier
from straypoint.operators.graphs import (
    follow_to_roots,
    mutual_links,
    nearest_denser_neighbor,
    parent_candidates,
    with_component,
)
from straypoint.operators.lof import SMOOTHING, local_outlier_factor
from straypoint.operators.neighbors import neighbor_lists, to_edges
from straypoint.operators.regions import density_clusters
from straypoint.operators.summaries import extent
from straypoint.plans.joins import lookup_join
from straypoint.plans.scratch import materialize_counted
from straypoint.sources.tables import Tables

GRAPH_K = 20


def mutual_neighbor_clusters(
    spark: SparkSession, tables_dir: str, k: int = GRAPH_K
) -> DataFrame:
    """Cluster points by the connected components of the mutual kNN graph.

    Very small clusters indicate isolated points or groups.
    """
    points = Tables(spark, tables_dir).bare_points()
    edges = mutual_links(to_edges(neighbor_lists(points, k)))
    return with_component(points.select("id"), edges).selectExpr(
        "id AS point_id", "component AS cluster_id", "component_size AS cluster_size"
    )


def outlier_groups(spark: SparkSession, tables_dir: str, k: int = GRAPH_K) -> DataFrame:
    """Group neighboring outliers so that each collective anomaly is reported once."""
    points = Tables(spark, tables_dir).points()
    scores = local_outlier_factor(points, k, eps=SMOOTHING, keep_lists=True)
    outliers, n_outliers = materialize_counted(scores.filter(is_outlier()))
    outlier_ids = outliers.selectExpr("id AS neighbor_id")
    edges = lookup_join(
        to_edges(outliers), outlier_ids, ["neighbor_id"], table_rows=n_outliers
    )
    return (
        with_component(outliers.select("id", "x", "y", "lof"), edges)
        .groupBy(col("component").alias("group_id"))
        .agg(count("*").alias("n_points"), F.max("lof").alias("max_lof"), *extent())
    )


def density_peak_clusters(
    spark: SparkSession, tables_dir: str, k: int = GRAPH_K
) -> DataFrame:
    """Assign each point to a density peak by repeatedly following the nearest denser neighbor."""
    candidates = parent_candidates(Tables(spark, tables_dir).bare_points(), k)
    paths = follow_to_roots(nearest_denser_neighbor(candidates))
    return paths.selectExpr(
        "id AS point_id", "parent_id", "root_id AS peak_id", "n_hops"
    )


def density_clusters_and_noise(
    spark: SparkSession, tables_dir: str, radius: float = 2.0, min_others: int = 3
) -> DataFrame:
    """Split points into arbitrarily shaped dense clusters and noise (DBSCAN)."""
    labeled = density_clusters(
        Tables(spark, tables_dir).bare_points(), radius, min_others
    )
    return labeled.withColumnsRenamed({"id": "point_id", "role": "point_role"})


def peel_outliers(
    spark: SparkSession, tables_dir: str, k: int = GRAPH_K, max_passes: int = 5
) -> DataFrame:
    """Iteratively remove outliers and rescore the remaining points to detect masked outliers."""
    peeled = peel(
        Tables(spark, tables_dir).points(), k, AUTO_THRESHOLD, max_passes, SMOOTHING
    )
    return peeled.withColumnRenamed("id", "point_id")


DENSITY_CLUSTERS_AND_NOISE_SQL = f"""
WITH RECURSIVE close AS MATERIALIZED (
    SELECT a.id, b.id AS other, round({sql.EUCLIDEAN}, 9) AS dist
    FROM {sql.POINTS} a JOIN {sql.POINTS} b ON b.x BETWEEN a.x - 3 AND a.x + 3
    WHERE a.id <> b.id AND dist <= 2),
cores AS MATERIALIZED (SELECT id FROM close GROUP BY id HAVING count(*) >= 3),
least_linked(id, cluster_id) USING KEY (id) AS (
    SELECT id, id FROM cores
    UNION ALL
    SELECT other, min(changed.cluster_id)
    FROM least_linked changed JOIN close USING (id)
    JOIN recurring.least_linked known ON known.id = other
    WHERE changed.cluster_id < known.cluster_id GROUP BY other),
members AS (
    SELECT id, 'core' AS point_role, cluster_id FROM least_linked
    UNION ALL
    SELECT close.id, 'border', first(cluster_id ORDER BY dist, other)
    FROM close ANTI JOIN cores USING (id) JOIN least_linked ON least_linked.id = other
    GROUP BY close.id)
SELECT id AS point_id, coalesce(point_role, 'noise') AS point_role, cluster_id,
    nullif(count(cluster_id) OVER (PARTITION BY cluster_id), 0) AS cluster_size
FROM {sql.POINTS} LEFT JOIN members USING (id)"""

DENSITY_PEAK_CLUSTERS_SQL = f"""
WITH RECURSIVE graph AS MATERIALIZED {sql.edges(sql.POINTS, 20)},
reach AS (SELECT id, max(dist) AS k_distance FROM graph GROUP BY id),
parents AS MATERIALIZED (
    SELECT id, parent_id FROM {sql.POINTS} LEFT JOIN (
        SELECT e.id, arg_min(neighbor_id, neighbor_rank) AS parent_id
        FROM graph e JOIN reach a ON a.id = e.id JOIN reach b ON b.id = e.neighbor_id
        WHERE (b.k_distance, b.id) < (a.k_distance, a.id) GROUP BY e.id) USING (id)),
paths AS (
    SELECT id AS point_id, parent_id, id AS peak_id, 0::BIGINT AS n_hops
    FROM parents WHERE parent_id IS NULL
    UNION ALL
    SELECT id, parents.parent_id, peak_id, n_hops + 1
    FROM parents JOIN paths ON parents.parent_id = point_id)
SELECT * FROM paths"""
