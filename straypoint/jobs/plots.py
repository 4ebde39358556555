"""Jobs that aggregate or downsample points and scores into tables small enough to plot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, when

from straypoint.functions.numbers import round_score, exceeds_threshold, is_finite
from straypoint.jobs import sql
from straypoint.operators.decisions import AUTO_THRESHOLD, LISTING_THRESHOLD
from straypoint.operators.lof import DEFAULT_K, local_outlier_factor
from straypoint.operators.summaries import (
    extent,
    grid_summary,
    summarize_boxes,
    downsample_for_plot,
)
from straypoint.plans.joins import join_within_groups
from straypoint.sources.tables import Tables

MAX_GROUPED_SCORE = 1e12


def _load_scored_points(tables: Tables, how: str = "inner") -> DataFrame:
    return join_within_groups(
        tables.points().drop("features"), tables.scores("current"), ["id"], how=how
    )


def density_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the points in each grid cell."""
    points = Tables(spark, tables_dir).points()
    return grid_summary(points, points, count("*").alias("n_points"))


def score_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate the finite scores of the ``current`` run by grid cell for a heat map."""
    tables = Tables(spark, tables_dir)
    finite_score = when(is_finite("score"), col("score"))
    return grid_summary(
        _load_scored_points(tables, "left"),
        tables.points(),
        count("*").alias("n_points"),
        count(finite_score).alias("n_scored"),
        avg(finite_score).alias("mean_score"),
        F.max(finite_score).alias("max_score"),
    )


def outlier_grid(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Count points with LOF >= 1 (``n_red``) and all other points (``n_green``) per grid cell."""
    points = Tables(spark, tables_dir).points()
    is_flagged = exceeds_threshold(
        round_score("lof"), LISTING_THRESHOLD, inclusive=True
    )
    return grid_summary(
        local_outlier_factor(points, k).withColumn("is_red", is_flagged),
        points,
        expr("count_if(is_red) AS n_red"),
        expr("count_if(NOT is_red) AS n_green"),
    )


def group_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bin the ``current`` run's scores to two decimals, with a count and bounding box per bin."""
    return (
        _load_scored_points(Tables(spark, tables_dir))
        .filter(F.abs("score") < MAX_GROUPED_SCORE)
        .groupBy(expr("bigint(round(100 * score))").alias("score_hundredths"))
        .agg(count("*").alias("n_points"), *extent())
    )


def box_outlier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the ``current`` run within each view box, including its highest-scoring point."""
    tables = Tables(spark, tables_dir)
    scored = _load_scored_points(tables).filter("NOT isnan(score)")
    summary = summarize_boxes(scored, tables.read("view_boxes"), LISTING_THRESHOLD)
    return summary.withColumnRenamed("top_id", "top_point_id")


def plot_sample(spark: SparkSession, tables_dir: str, one_in: int = 50) -> DataFrame:
    """Downsample the scored points for a scatter plot while keeping every outlier."""
    sampled = downsample_for_plot(
        _load_scored_points(Tables(spark, tables_dir)), AUTO_THRESHOLD, one_in
    )
    return sampled.withColumnRenamed("id", "point_id")


_CELLS = f"(SELECT id, {sql.grid_cell('x')}, {sql.grid_cell('y')} FROM {sql.POINTS})"
_SCORED = f"(FROM {sql.POINTS} JOIN {sql.run_scores('current')} USING (id))"

DENSITY_GRID_SQL = (
    f"SELECT cell_x, cell_y, count(*) AS n_points FROM {_CELLS} GROUP BY ALL"
)

SCORE_GRID_SQL = f"""
SELECT cell_x, cell_y, count(*) AS n_points, count(score) AS n_scored,
    avg(score) AS mean_score, max(score) AS max_score
FROM {_CELLS} LEFT JOIN (FROM {sql.run_scores("current")} WHERE isfinite(score)) USING (id)
GROUP BY ALL"""

OUTLIER_GRID_SQL = f"""
SELECT cell_x, cell_y, count(*) FILTER (round(lof, 9) >= 1 AND NOT isnan(lof)) AS n_red,
    count(*) - n_red AS n_green
FROM {_CELLS} JOIN {sql.scores(sql.POINTS, 50)} USING (id) GROUP BY cell_x, cell_y"""

GROUP_BY_SCORE_SQL = f"""
SELECT round(100 * score)::BIGINT AS score_hundredths, count(*) AS n_points,
    min(x) AS x_min, max(x) AS x_max, min(y) AS y_min, max(y) AS y_max
FROM {_SCORED} WHERE abs(score) < 1e12 GROUP BY ALL"""

BOX_OUTLIER_SUMMARY_SQL = f"""
SELECT box_id, count(id) AS n_points, count(*) FILTER (score >= 1) AS n_outliers,
    max(score) AS max_score, first(id ORDER BY score DESC, id) AS top_point_id
FROM view_boxes LEFT JOIN (FROM {_SCORED} WHERE NOT isnan(score))
    ON coalesce(x_min < x, true) AND coalesce(x < x_max AND NOT isnan(x_max), true)
    AND coalesce(y_min < y, true) AND coalesce(y < y_max AND NOT isnan(y_max), true)
GROUP BY box_id"""
