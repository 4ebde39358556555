"""Jobs that process set-valued records using Jaccard distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from straypoint.jobs import sql
from straypoint.operators.jaccard import jaccard_lof, jaccard_neighbors
from straypoint.operators.lof import SMOOTHING
from straypoint.sources.tables import Tables


def _load_tag_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    tag_sets = Tables(spark, tables_dir).read("tag_sets")
    return tag_sets.filter("tags IS NOT NULL").withColumnRenamed("set_id", "id")


def lof_jaccard(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Compute the local outlier factor of each tag set."""
    scores = jaccard_lof(_load_tag_sets(spark, tables_dir), k, SMOOTHING)
    return scores.selectExpr("id AS set_id", "k_distance", "lof")


def close_jaccard_neighbors(
    spark: SparkSession, tables_dir: str, k: int = 5, max_distance: float = 0.5
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each non-empty set within ``max_distance``.

    Scales to large inputs through prefix filtering: at the default distance limit, only the rarer
    half of each set's tags needs to be searched. No neighbour within the limit is missed.
    """
    tag_sets = _load_tag_sets(spark, tables_dir).filter("size(array_compact(tags)) > 0")
    edges = jaccard_neighbors(tag_sets, k, max_distance)
    return edges.selectExpr("id AS set_id", "neighbor_rank", "neighbor_id", "dist")


_SETS = """(
    SELECT 0 AS grp, set_id AS id, list_distinct(tags) AS features
    FROM tag_sets WHERE tags IS NOT NULL)"""
_INTERSECTION_SIZE = "len(list_intersect(a.features, b.features))"
_JACCARD = f"coalesce(1 - {_INTERSECTION_SIZE} / nullif(len(a.features) + len(b.features) - {_INTERSECTION_SIZE}, 0), 0)"

LOF_JACCARD_SQL = f"""
SELECT id AS set_id, k_distance, lof FROM {sql.scores(_SETS, 20, SMOOTHING, distance=_JACCARD)}"""

CLOSE_JACCARD_NEIGHBORS_SQL = f"""
SELECT id AS set_id, neighbor_rank::INT AS neighbor_rank, neighbor_id, dist
FROM {sql.edges(f"(FROM {_SETS} WHERE len(features) > 0)", 5, _JACCARD)} WHERE dist <= 0.5"""
