"""Jobs that process saved neighbor lists without requiring point coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from straypoint.jobs import sql
from straypoint.operators.lof import (
    compute_lrd,
    k_distances,
    compute_lof,
    with_reach_dist,
)
from straypoint.operators.neighbors import merge_neighbors, to_edges
from straypoint.plans.folders import fingerprint, has_run_marker, write_run_marker
from straypoint.plans.joins import join_within_groups, lookup_join
from straypoint.plans.scratch import materialize, materialize_counted
from straypoint.sources.neighbor_files import parse_neighbor_lines, read_neighbor_lists
from straypoint.sources.score_files import read_scores, write_scores
from straypoint.sources.tables import Tables
from straypoint.sources.text import scan_lines

SHARD_K = 5


def merge_shard_lists(
    spark: SparkSession, lists_dir: str, k: int = SHARD_K
) -> DataFrame:
    """Merge the saved per-shard candidates into each point's ``k`` nearest neighbors."""
    return merge_neighbors(to_edges(read_neighbor_lists(spark, lists_dir)), k)


def resume_scoring(
    spark: SparkSession, lists_dir: str, output_dir: str, k: int = SHARD_K
) -> DataFrame:
    """Resume an interrupted scoring run from its saved neighbor lists.

    The stages ``edges``, ``lrd`` and ``lof`` are written to ``output_dir`` in order. Stages already
    completed there for the same ``k`` and input files are skipped. Values that depend on a missing
    neighbor list are null in the result and omitted from the output files.
    """
    run_id = f"k{k}-{fingerprint(spark, lists_dir)}"
    edges_dir, lrd_dir, lof_dir = (
        f"{output_dir}/{stage}" for stage in ("edges", "lrd", "lof")
    )
    if not has_run_marker(spark, edges_dir, run_id):
        merge_shard_lists(spark, lists_dir, k).write.mode("overwrite").parquet(
            edges_dir
        )
        write_run_marker(spark, edges_dir, run_id)
    edges = spark.read.parquet(edges_dir)
    k_dists, n_points = materialize_counted(k_distances(edges).drop("n_neighbors"))

    if not has_run_marker(spark, lrd_dir, run_id):
        reach_dists = with_reach_dist(edges, k_dists, n_known=n_points)
        write_scores(compute_lrd(reach_dists), "lrd", lrd_dir, mode="overwrite")
        write_run_marker(spark, lrd_dir, run_id)
    lrd = read_scores(spark, lrd_dir).toDF("id", "lrd")

    if not has_run_marker(spark, lof_dir, run_id):
        scores = compute_lof(edges, lrd, n_points=n_points)
        write_scores(scores, "lof", lof_dir, mode="overwrite")
        write_run_marker(spark, lof_dir, run_id)
    lof = read_scores(spark, lof_dir).toDF("id", "lof")

    return join_within_groups(
        join_within_groups(k_dists, lrd, ["id"], how="left"), lof, ["id"], how="left"
    )


def audit_neighbor_lines(lines: DataFrame) -> DataFrame:
    """Count blank, valid, malformed and unsorted lines, and total and dangling entries, per file.

    An entry is dangling if its neighbor has no valid line in any file.
    """
    lines = materialize(
        parse_neighbor_lines(lines).selectExpr(
            "file_name",
            "id",
            "neighbor_ids",
            "trim(line_text) = '' AS is_blank",
            "distances != sort_array(distances) AS is_unsorted",
        )
    )
    entries = lines.selectExpr(
        "file_name", "id", "explode(neighbor_ids) AS neighbor_id"
    )
    known_ids = lines.selectExpr("id AS neighbor_id").distinct()
    dangling = (
        lookup_join(entries, known_ids, ["neighbor_id"], how="left_anti")
        .groupBy("file_name")
        .agg(expr("count(*) AS n_dangling"))
    )
    counts = lines.groupBy("file_name").agg(
        expr("count_if(is_blank) AS n_blank"),
        expr("count(id) AS n_good"),
        expr("count_if(id IS NULL AND NOT is_blank) AS n_malformed"),
        expr("count_if(is_unsorted) AS n_unsorted"),
        expr("coalesce(sum(array_size(neighbor_ids)), 0) AS n_entries"),
    )
    return join_within_groups(counts, dangling, ["file_name"], how="left").fillna(
        {"n_dangling": 0}
    )


def audit_neighbor_folder(spark: SparkSession, lists_dir: str) -> DataFrame:
    """Check saved neighbor lists for corruption and missing points before resuming a run."""
    return audit_neighbor_lines(scan_lines(spark, lists_dir, recursive=True))


def audit_neighbor_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ``audit_neighbor_folder`` checks on files stored in the ``neighbor_lines`` table."""
    return audit_neighbor_lines(Tables(spark, tables_dir).read("neighbor_lines"))


AUDIT_NEIGHBOR_FILES_SQL = f"""
WITH parsed AS {sql.NEIGHBOR_LINES},
dangling AS (
    SELECT file_name, count(*) AS n
    FROM (SELECT file_name, unnest(neighbor_ids) AS id FROM parsed WHERE is_good)
    ANTI JOIN (SELECT id FROM parsed WHERE is_good) USING (id) GROUP BY file_name)
SELECT file_name, count(*) FILTER (regexp_full_match(line_text, ' *')) AS n_blank,
    count(*) FILTER (is_good) AS n_good, count(*) - n_blank - n_good AS n_malformed,
    count(*) FILTER (is_good AND distances <> list_sort(distances)) AS n_unsorted,
    coalesce(sum(len(distances)) FILTER (is_good), 0)::BIGINT AS n_entries,
    coalesce(max(n), 0) AS n_dangling
FROM parsed LEFT JOIN dangling USING (file_name) GROUP BY file_name"""
