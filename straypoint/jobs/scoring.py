"""Jobs that score and label 2D points or the rows of any keyed table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count_if, expr, lit, when

from straypoint.functions.numbers import (
    SCORE_DECIMALS,
    round_score,
    exceeds_threshold,
    is_finite,
    round_significant,
)
from straypoint.functions.vectors import all_finite
from straypoint.jobs import sql
from straypoint.jobs.point_files import score_and_save
from straypoint.operators.angles import abod
from straypoint.operators.approximate import lof_of_sample
from straypoint.operators.decisions import (
    AUTO_THRESHOLD,
    LISTING_THRESHOLD,
    MANUAL_THRESHOLD,
    flag_contamination,
    is_outlier,
    negative_outlier_factor,
    prediction,
    rank_and_flag,
)
from straypoint.operators.evaluation import latest_labels
from straypoint.operators.locations import lof_by_location, lof_with_ties, weighted_lof
from straypoint.operators.lof import (
    DEFAULT_K,
    SMOOTHING,
    attach_lof,
    local_outlier_factor,
    lof_sweep,
)
from straypoint.operators.search import check_k
from straypoint.operators.summaries import in_region
from straypoint.operators.surroundings import inspect_surroundings
from straypoint.plans.joins import join_within_groups
from straypoint.plans.ordering import top_rows
from straypoint.plans.scratch import new_folder
from straypoint.sources.point_files import handle_invalid
from straypoint.sources.tables import Tables, plane_points

# Commonly compared values of k (the number of neighbours).
DEFAULT_K_VALUES = (3, 5, 20, 50)

# 2D regions of interest. All bounds are exclusive.
REGIONS = {
    "lower_right": {"x_min": 100, "y_max": 20},
    "upper_right": {"x_min": 80, "y_min": 80},
    "middle": {"x_min": 30, "x_max": 70},
}


def score_vectors(
    vectors: DataFrame, output_dir: str, k: int = 3, on_invalid: str = "quarantine"
) -> DataFrame:
    """Score a table of ``id, features`` of any dimension, and save all five stages.

    Rows with non-finite features are written to ``<output_dir>/quarantine``, unless ``on_invalid``
    is ``drop`` or ``error``.
    """
    check_k(k)
    is_valid = all_finite(col("features").cast("array<double>"))
    handle_invalid(vectors.filter(~is_valid), on_invalid, f"{output_dir}/quarantine")
    return score_and_save(vectors.filter(is_valid), k, output_dir)


def lof_scores(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, k: int = 3
) -> DataFrame:
    """Compute, save and return each point's LOF score and intermediate values."""
    points = Tables(spark, tables_dir).read("points")
    points = points.selectExpr("point_id AS id", "array(x, y) AS features")
    scores = score_vectors(points, output_dir or new_folder(spark, "output"), k)
    return scores.selectExpr(
        "id AS point_id", "k_distance", "lrd", "lof", "lof_over_lrd"
    )


def score_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add LOF scores to the ``part`` table, using size and retail price as features."""
    parts = Tables(spark, tables_dir).read("part")
    return attach_lof(
        parts, "p_partkey", ["p_size", "p_retailprice"], decimals=SCORE_DECIMALS
    )


def inspect_score_regions(
    spark: SparkSession,
    tables_dir: str,
    k: int = DEFAULT_K,
    *,
    regions: Mapping[str, Mapping[str, float]] = REGIONS,
) -> DataFrame:
    """Score the full dataset and return the points inside the named regions."""
    region = coalesce(
        *(when(in_region(**bounds), name) for name, bounds in regions.items())
    )
    return (
        local_outlier_factor(Tables(spark, tables_dir).points(), k)
        .select(
            col("id").alias("point_id"), region.alias("region_name"), "x", "y", "lof"
        )
        .filter("region_name IS NOT NULL")
    )


def inspect_target_surroundings(
    spark: SparkSession, tables_dir: str, radius: float = 1.0, k: int = DEFAULT_K
) -> DataFrame:
    """Count points and outliers within ``radius`` of each probe, and find the top-scoring point."""
    tables = Tables(spark, tables_dir)
    report = inspect_surroundings(tables.bare_points(), tables.probes(), radius, k)
    return report.withColumnsRenamed({"id": "probe_id", "top_id": "top_point_id"})


def predict_contamination(
    spark: SparkSession, tables_dir: str, k: int = 5, contamination: float = 0.1
) -> DataFrame:
    """Label approximately the top ``contamination`` fraction of points as outliers."""
    scores = local_outlier_factor(Tables(spark, tables_dir).points(), k, eps=SMOOTHING)
    return flag_contamination(scores, contamination).select(
        col("id").alias("point_id"),
        "x",
        "y",
        negative_outlier_factor(),
        prediction("is_outlier").alias("prediction"),
        col("is_outlier").cast("int"),
    )


def lof_ties_included(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Compute LOF by the standard definition, including all neighbours tied at the k-distance."""
    scores = lof_with_ties(Tables(spark, tables_dir).bare_points(), k, "include")
    return scores.selectExpr(
        "id AS point_id", "n_neighbors", "k_distance", "lrd", "lof"
    )


def lof_distinct_distances(
    spark: SparkSession, tables_dir: str, k: int = 3
) -> DataFrame:
    """Compute LOF over ``k`` distinct distances, so that duplicate points get finite scores."""
    scores = lof_with_ties(Tables(spark, tables_dir).bare_points(), k, "distinct")
    return scores.selectExpr("id AS point_id", "n_neighbors", "k_distance", "lof")


def lof_distinct_locations(
    spark: SparkSession, tables_dir: str, k: int = 20
) -> DataFrame:
    """Assign each point the LOF of its deduplicated location, so duplicates don't bias scores."""
    scores = lof_by_location(Tables(spark, tables_dir).bare_points(), k)
    return scores.selectExpr("id AS point_id", "location_id", "n_copies", "lof")


def lof_with_weights(
    spark: SparkSession, tables_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Compute LOF for pre-aggregated rows as if each row were repeated ``weight`` times."""
    sites = plane_points(Tables(spark, tables_dir).read("weighted_points"), "site_id")
    scores = weighted_lof(sites, k=k)
    return scores.selectExpr("id AS site_id", "weight", "k_distance", "lrd", "lof")


def lof_k_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute LOF for all ``DEFAULT_K_VALUES`` to find outliers robust to the choice of k."""
    return (
        lof_sweep(
            Tables(spark, tables_dir).bare_points(), DEFAULT_K_VALUES, eps=SMOOTHING
        )
        .groupBy(col("id").alias("point_id"))
        .agg(
            *(
                expr(f"max(lof) FILTER (WHERE k = {k}) AS lof_{k}")
                for k in DEFAULT_K_VALUES
            ),
            F.max("lof").alias("max_lof"),
            count_if(is_outlier()).cast("int").alias("n_flagged"),
        )
    )


def top_local_outliers(
    spark: SparkSession, tables_dir: str, k: int = DEFAULT_K, n: int = 100
) -> DataFrame:
    """Return the ``n`` unlabelled points with the highest finite LOF scores."""
    scores = local_outlier_factor(Tables(spark, tables_dir).points(), k).filter(
        is_finite("lof")
    )
    labels = latest_labels(Tables(spark, tables_dir).read("point_reviews"))
    candidates = join_within_groups(scores, labels, ["id"], how="left_anti")
    top_outliers = top_rows(
        candidates, n, [round_score("lof").desc(), "id"], "score_rank"
    )
    return top_outliers.selectExpr("id AS point_id", "x", "y", "lof", "score_rank")


def abod_scores(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Compute angle-based outlier detection (ABOD) scores; lower is more anomalous."""
    return abod(Tables(spark, tables_dir).bare_points(), k).withColumnRenamed(
        "id", "point_id"
    )


def rank_lof_and_abod(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Rank points by LOF and ABOD using one neighbour search, and flag the top of each ranking."""
    points = Tables(spark, tables_dir).bare_points()
    scores = abod(points, k, with_lof=True).select("id", "lof", "abod")
    ranked = rank_and_flag(
        scores, lof=round_score("lof"), abod=-round_significant("abod", SCORE_DECIMALS)
    )
    return ranked.selectExpr(
        "id AS point_id", "lof_rank", "lof_out", "abod_rank", "abod_out"
    )


def estimate_outlier_share(
    spark: SparkSession, tables_dir: str, k: int = DEFAULT_K, error: float = 0.01
) -> DataFrame:
    """Estimate from a sample the fraction each standard threshold flags, to within ``error``."""
    points = Tables(spark, tables_dir).bare_points()
    scores, n_points = lof_of_sample(points, k, error, SMOOTHING)
    rules = {
        f"at_least_{LISTING_THRESHOLD}": exceeds_threshold(
            "lof", LISTING_THRESHOLD, inclusive=True
        ),
        f"above_{MANUAL_THRESHOLD}": exceeds_threshold("lof", MANUAL_THRESHOLD),
        f"above_{AUTO_THRESHOLD}": exceeds_threshold("lof", AUTO_THRESHOLD),
    }
    fractions = array(*(avg(rule.cast("int")) for rule in rules.values())).alias(
        "share"
    )
    return (
        scores.withColumn("lof", round_score("lof"))
        .agg(lit(list(rules)).alias("rule_name"), fractions)
        .selectExpr("inline(arrays_zip(rule_name, share))")
        .selectExpr("rule_name", f"{n_points}L AS n_points", "share")
    )


LOF_SCORES_SQL = f"""
SELECT id AS point_id, k_distance, lrd, lof, lof / lrd AS lof_over_lrd
FROM {sql.scores(sql.POINTS, 3)}"""

_PARTS = """(
    SELECT 0 AS grp, p_partkey AS id, [p_size, p_retailprice] AS features
    FROM part WHERE p_size IS NOT NULL AND isfinite(p_retailprice))"""

SCORE_TABLE_ROWS_SQL = f"""
SELECT part.*, lof
FROM part LEFT JOIN {sql.scores(_PARTS, 50, order="round(dist, 9), neighbor_id")} ON id = p_partkey
"""

INSPECT_SCORE_REGIONS_SQL = f"""
SELECT id AS point_id, CASE
    WHEN x > 100 AND y < 20 THEN 'lower_right'
    WHEN x > 80 AND y > 80 THEN 'upper_right'
    WHEN x > 30 AND x < 70 THEN 'middle' END AS region_name, x, y, lof
FROM {sql.scores(sql.POINTS, 50)} WHERE region_name IS NOT NULL"""

INSPECT_TARGET_SURROUNDINGS_SQL = f"""
SELECT a.id AS probe_id, count(b.id) AS n_points, count(*) FILTER (ranked > 1.5) AS n_outliers,
    first(lof ORDER BY ranked DESC, b.id) FILTER (ranked IS NOT NULL) AS max_lof,
    first(b.id ORDER BY ranked DESC, b.id) FILTER (ranked IS NOT NULL) AS top_point_id
FROM {sql.PROBES} a
LEFT JOIN (SELECT *, if(isnan(lof), NULL, round(lof, 9)) ranked FROM {sql.scores(sql.POINTS, 50)}) b
    ON {sql.EUCLIDEAN} < 1
GROUP BY a.id"""

# Cap each location at 51 (k + 1) copies; further duplicates don't affect any score.
_EXPANDED_SITES = """(
    SELECT 0 AS grp, row_number() OVER (ORDER BY site_id, copy) AS id, [x, y] AS features, *
    FROM (SELECT *, unnest(range(least(weight, 51))) AS copy FROM weighted_points WHERE weight >= 1)
    WHERE isfinite(x) AND isfinite(y))"""

LOF_WITH_WEIGHTS_SQL = f"""
SELECT site_id, weight, k_distance, lrd, lof FROM {sql.scores(_EXPANDED_SITES, 50)} WHERE copy = 0"""

PREDICT_CONTAMINATION_SQL = f"""
SELECT id AS point_id, x, y, -lof AS negative_outlier_factor,
    if(round(lof, 9) > round(quantile_cont(lof, 0.9) OVER (), 9), -1, 1) AS prediction,
    if(prediction = -1, 1, 0) AS is_outlier
FROM {sql.scores(sql.POINTS, 5, SMOOTHING)}"""

LOF_TIES_INCLUDED_SQL = f"""
SELECT id AS point_id, coalesce(size, 0) AS n_neighbors, k_distance, lrd, lof
FROM {sql.scores(sql.POINTS, 20, order="dist", rank="rank")}"""

LOF_DISTINCT_DISTANCES_SQL = f"""
SELECT id AS point_id, coalesce(size, 0) AS n_neighbors, k_distance, lof
FROM {sql.scores(sql.POINTS, 3, order="dist", rank="dense_rank")}"""

_LOCATIONS = f"""(
    SELECT grp, min(id) AS id, any_value(features) AS features, x, y, count(*) AS n_copies
    FROM {sql.POINTS} GROUP BY grp, x, y)"""

LOF_DISTINCT_LOCATIONS_SQL = f"""
SELECT p.id AS point_id, l.id AS location_id, n_copies, lof
FROM {sql.POINTS} p JOIN {sql.scores(_LOCATIONS, 20)} l USING (x, y)"""

SWEPT_SCORES_SQL = " UNION ALL ".join(
    f"SELECT {k} AS k, id, lof FROM {sql.scores(sql.POINTS, k, SMOOTHING)}"
    for k in DEFAULT_K_VALUES
)

LOF_K_SWEEP_SQL = f"""
SELECT id AS point_id, {", ".join(f"max(lof) FILTER (k = {k}) AS lof_{k}" for k in DEFAULT_K_VALUES)},
    max(lof) AS max_lof, (count(*) FILTER (round(lof, 9) > 1.5))::INT AS n_flagged
FROM ({SWEPT_SCORES_SQL}) GROUP BY id"""

TOP_LOCAL_OUTLIERS_SQL = f"""
SELECT id AS point_id, x, y, lof,
    row_number() OVER (ORDER BY round(lof, 9) DESC, id)::INT AS score_rank
FROM {sql.scores(sql.POINTS, 50)} ANTI JOIN {sql.LABELS} USING (id)
WHERE isfinite(lof) QUALIFY score_rank <= 100"""

ABOD_SCORES_SQL = f"""
WITH offsets AS (
    SELECT e.id, neighbor_id, n.x - p.x AS dx, n.y - p.y AS dy, dx * dx + dy * dy AS squared
    FROM {sql.edges(sql.POINTS, 20)} e
    JOIN {sql.POINTS} p ON p.id = e.id JOIN {sql.POINTS} n ON n.id = e.neighbor_id WHERE dist > 0),
pairs AS (
    SELECT u.id, (u.dx * v.dx + u.dy * v.dy) / (u.squared * v.squared) AS value,
        1 / sqrt(u.squared * v.squared) AS weight
    FROM offsets u JOIN offsets v ON u.id = v.id AND u.neighbor_id < v.neighbor_id),
means AS (SELECT id, sum(weight * value) / sum(weight) AS mean FROM pairs GROUP BY id)
SELECT id AS point_id, count(value)::INT AS n_pairs,
    if(min(value) = max(value), 0, sum(weight * (value - mean) ^ 2) / sum(weight)) AS abod
FROM {sql.POINTS} LEFT JOIN pairs USING (id) LEFT JOIN means USING (id) GROUP BY id"""

RANK_LOF_AND_ABOD_SQL = f"""
SELECT point_id,
    if(high IS NULL, NULL, dense_rank() OVER (ORDER BY high DESC NULLS LAST)) AS lof_rank,
    if(200 * lof_rank < count(*) OVER (), 1, 0) AS lof_out,
    if(low IS NULL, NULL, dense_rank() OVER (ORDER BY low NULLS LAST)) AS abod_rank,
    if(200 * abod_rank < count(*) OVER (), 1, 0) AS abod_out
FROM (
    SELECT point_id, if(isnan(lof), NULL, round(lof, 9)) AS high,
        printf('%.8e', abod)::DOUBLE AS low
    FROM {sql.scores(sql.POINTS, 20)} JOIN ({ABOD_SCORES_SQL}) ON id = point_id)"""
