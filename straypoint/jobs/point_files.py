"""Jobs that read or write headerless point files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from straypoint.functions.numbers import ratio
from straypoint.jobs import sql
from straypoint.operators.decisions import flag_contamination
from straypoint.operators.lof import DEFAULT_K, SMOOTHING, local_outlier_factor
from straypoint.operators.neighbors import chunked_reverse_lists, with_self
from straypoint.operators.search import check_k
from straypoint.plans.concurrent import run_concurrently
from straypoint.plans.joins import join_within_groups
from straypoint.plans.ordering import with_position
from straypoint.plans.scratch import materialize, new_folder, store
from straypoint.sources.generators import (
    generate_mixture,
    generate_points,
    filter_valid_specs,
)
from straypoint.sources.neighbor_files import write_neighbor_lists
from straypoint.sources.point_files import (
    LINE_CLASSES,
    classify_point_lines,
    read_points,
    read_table,
    rejected_lines,
    valid_points,
    write_indexed_points,
    write_points,
)
from straypoint.sources.score_files import read_latest_scores, read_scores, write_scores
from straypoint.sources.tables import Tables
from straypoint.sources.text import read_lines, with_line_origins

ANOMALY_K = 20
ANOMALY_FRACTION = 0.03

_COORDINATE_EXPRS = "features[0] AS x", "features[1] AS y"


def score_and_save(points: DataFrame, k: int, output_dir: str) -> DataFrame:
    """Compute LOF scores and write all five stages as text, overwriting existing output.

    ``kneighbors`` holds each point's nearest neighbours and ``reverse`` its reverse neighbours.
    Both have one line per point, with the point itself first and the rest ordered by distance.
    ``lrd`` holds the local reachability density (LRD), ``averagelrd`` the local outlier factor
    (LOF), and ``lof`` the LOF divided by the LRD.
    """
    spark = points.sparkSession
    scored_lists = local_outlier_factor(points, k, keep_lists=True, listers=True)
    scores = scored_lists.withColumn("lof_over_lrd", ratio("lof", "lrd"))
    scores = store(spark, scores.drop("neighbor_ids", "distances", "listers"))

    def write_reverse_neighbors(path: str, mode: str) -> None:
        reverse_lists, hub_chunks = chunked_reverse_lists(scored_lists)
        write_neighbor_lists(reverse_lists, path, mode, hub_chunks)

    writers = {
        "reverse": write_reverse_neighbors,
        "kneighbors": partial(write_neighbor_lists, with_self(scored_lists)),
        "lrd": partial(write_scores, scores, "lrd"),
        "averagelrd": partial(write_scores, scores, "lof"),
        "lof": partial(write_scores, scores, "lof_over_lrd"),
    }
    write_tasks = [
        partial(w, f"{output_dir}/{name}", "overwrite") for name, w in writers.items()
    ]
    run_concurrently(spark, *write_tasks)
    return scores


def score_point_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    dims: int = 2,
    k: int = DEFAULT_K,
    on_invalid: str = "quarantine",
    *,
    origins: DataFrame | None = None,
) -> DataFrame:
    """Score all point files in a directory as one dataset and save every stage (the main job).

    Invalid lines are written to ``<output_dir>/quarantine`` with their file name and line number,
    unless ``on_invalid`` is ``drop`` or ``error``. For ``origins``, see :func:`read_points`.
    """
    check_k(k)
    points = read_points(
        spark, input_dir, dims, on_invalid, f"{output_dir}/quarantine", origins
    )
    scores = score_and_save(materialize(points), k, output_dir)
    return scores.select("id", "lrd", "lof", "lof_over_lrd")


def extract_anomalies(
    spark: SparkSession,
    input_dir: str,
    k: int = ANOMALY_K,
    share: float = ANOMALY_FRACTION,
) -> DataFrame:
    """Return the top ``share`` fraction of points by LOF from a directory of ``x,y`` files."""
    points = read_points(spark, input_dir, on_invalid="drop").selectExpr(
        "*", *_COORDINATE_EXPRS
    )
    scores = local_outlier_factor(materialize(points), k, eps=SMOOTHING)
    anomalies = flag_contamination(scores, share).filter("is_outlier")
    return anomalies.select("id", "x", "y", "lof", "cutoff")


def overlay_scores(
    spark: SparkSession, points_dir: str, runs_dir: str, run_name: str
) -> DataFrame:
    """Join a run's scores to ``x,y`` points for plotting, using line position as the point id."""
    points = read_points(spark, points_dir, on_invalid="drop").selectExpr(
        "id", *_COORDINATE_EXPRS
    )
    return join_within_groups(
        points, read_latest_scores(spark, runs_dir, run_name), ["id"]
    )


def generate_and_score(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    seed: int = 1,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Generate all disc clusters, write them as point files, then load and score those files."""
    check_k(k)
    output_dir = output_dir or new_folder(spark, "output")
    disc_specs = filter_valid_specs(
        Tables(spark, tables_dir).read("cluster_specs"), ["disc"]
    )
    points = materialize(generate_mixture(disc_specs, seed))
    write_points(points, f"{output_dir}/points", mode="overwrite")
    write_indexed_points(points, f"{output_dir}/indexed", mode="overwrite")
    scores = score_point_files(spark, f"{output_dir}/points", output_dir, k=k)
    return join_within_groups(
        points.drop("features"), scores.select("id", "lof"), ["id"], how="left"
    )


def generate_point_files(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, seed: int = 1
) -> DataFrame:
    """Generate all disc and blob clusters and write them as ``x,y`` files for scale testing."""
    points = generate_points(
        filter_valid_specs(Tables(spark, tables_dir).read("cluster_specs")), seed
    )
    points_dir = f"{output_dir or new_folder(spark, 'output')}/points"
    write_points(points, points_dir, mode="overwrite", order=())
    return points.select("spec_id", "point_no", "x", "y")


def generate_blobs_and_flag(
    spark: SparkSession, tables_dir: str, seed: int = 1
) -> DataFrame:
    """Generate the Gaussian blobs and flag the top 3% of points in each by LOF."""
    blob_specs = filter_valid_specs(
        Tables(spark, tables_dir).read("cluster_specs"), ["blob"]
    )
    points = generate_points(blob_specs, seed).selectExpr(
        "spec_id", "point_no AS id", "x", "y", "features"
    )
    scores = local_outlier_factor(points, ANOMALY_K, ["spec_id"], eps=SMOOTHING)
    flagged = flag_contamination(scores, ANOMALY_FRACTION, ["spec_id"])
    return flagged.selectExpr(
        "spec_id", "id AS point_no", "x", "y", "lof", "is_outlier"
    )


def validate_point_files(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, dims: int = 2
) -> DataFrame:
    """Validate the files stored in the ``point_lines`` table; see ``validate_point_folder``."""
    return _validate_point_lines(
        Tables(spark, tables_dir).read("point_lines"), output_dir, dims
    )


def validate_point_folder(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, dims: int = 2
) -> DataFrame:
    """Count each file's lines by validation result and quarantine the invalid lines."""
    return _validate_point_lines(read_lines(spark, input_dir), output_dir, dims)


def _validate_point_lines(
    lines: DataFrame, output_dir: str | None, dims: int
) -> DataFrame:
    lines = classify_point_lines(lines, dims)
    quarantine_dir = (
        f"{output_dir or new_folder(lines.sparkSession, 'output')}/quarantine"
    )
    rejected_lines(lines).write.mode("overwrite").parquet(quarantine_dir)
    return lines.groupBy("file_name").agg(
        expr("count(*) AS n_lines"),
        *(
            expr(f"count_if(line_class = '{name}') AS n_{name}")
            for name in LINE_CLASSES
        ),
        expr("min(line_no) FILTER (WHERE line_class != 'valid') AS first_bad_line"),
    )


def index_point_files(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the files stored in the ``point_lines`` table; see ``index_point_folder``."""
    lines = with_position(
        Tables(spark, tables_dir).read("point_lines"), ["file_name", "line_no"]
    )
    return _index_point_lines(lines, output_dir or new_folder(spark, "output"))


def index_point_folder(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Assign point ids, write ``id,x,y`` files, and return the rows with source file and line."""
    return _index_point_lines(read_lines(spark, input_dir), output_dir)


def _index_point_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    indexed_dir = f"{output_dir}/indexed"
    write_indexed_points(
        valid_points(classify_point_lines(lines, 2)), indexed_dir, mode="overwrite"
    )
    indexed = read_table(
        lines.sparkSession, indexed_dir, "id bigint, x double, y double"
    )
    return join_within_groups(
        lines.selectExpr("position AS id", "file_name", "line_no"), indexed, ["id"]
    )


def reconcile_run_folders(
    spark: SparkSession,
    points_dir: str,
    scores_dir: str,
    dims: int = 2,
    *,
    origins: DataFrame | None = None,
) -> DataFrame:
    """Report ids with missing, orphaned or duplicate scores, before joining on line position.

    For ``origins``, see :func:`read_points`.
    """
    lines = classify_point_lines(read_lines(spark, points_dir), dims).drop(
        "line_text", "features"
    )
    score_stats = (
        read_scores(spark, scores_dir)
        .groupBy(col("id").alias("position"))
        .agg(expr("count(*) AS n_scores"), expr("min(score) != max(score) AS differ"))
    )
    problem_expr = """CASE
        WHEN line_class IS NULL THEN 'no_line'
        WHEN line_class != 'valid' THEN if(n_scores > 0, 'not_a_point', NULL)
        WHEN n_scores IS NULL THEN 'unscored'
        WHEN differ THEN 'conflicting'
        WHEN n_scores > 1 THEN 'repeated' END AS problem"""
    reconciled = join_within_groups(
        lines, score_stats, ["position"], how="full"
    ).selectExpr("*", problem_expr)
    return with_line_origins(
        reconciled.filter("problem IS NOT NULL"), origins
    ).selectExpr(
        "position AS id",
        "problem",
        "nvl(n_scores, 0) AS n_scores",
        "file_name",
        "line_no",
    )


def export_feed_vectors(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each feed as point files ordered by id, and return the vectors read back from them.

    ``<output_dir>/line_ids`` maps each line position to its vector id.
    """
    output_dir = output_dir or new_folder(spark, "output")
    vectors = Tables(spark, tables_dir).feed_vectors()
    write_points(vectors, f"{output_dir}/feeds", by=["feed_id"], mode="overwrite")
    line_ids = with_position(
        vectors.select("feed_id", "id"), ["id"], ["feed_id"]
    ).selectExpr("feed_id", "position AS row_id", "id AS vector_id")
    line_ids.write.mode("overwrite").parquet(f"{output_dir}/line_ids")

    saved_vectors = read_lines(
        spark, f"{output_dir}/feeds", "feed_id bigint"
    ).selectExpr(
        "feed_id",
        "position AS row_id",
        "CAST(split(line_text, ',') AS array<double>) AS features",
    )
    saved_ids = spark.read.schema(line_ids.schema).parquet(f"{output_dir}/line_ids")
    return join_within_groups(saved_ids, saved_vectors, ["feed_id", "row_id"])


_FIELD_PATTERN = f" *({sql.NUMBER}|NaN|-?Infinity) *"

VALIDATE_POINT_FILES_SQL = f"""
SELECT file_name, count(*) AS n_lines,
    {", ".join(f"count(*) FILTER (kind = '{name}') AS n_{name}" for name in LINE_CLASSES)},
    min(line_no) FILTER (kind <> 'valid') AS first_bad_line
FROM (
    SELECT *, CASE
        WHEN regexp_full_match(line_text, ' *') THEN 'blank'
        WHEN len(string_split(line_text, ',')) <> 2 THEN 'wrong_width'
        WHEN NOT regexp_full_match(line_text, '{_FIELD_PATTERN},{_FIELD_PATTERN}') THEN 'not_numeric'
        WHEN x IS NULL THEN 'not_finite'
        ELSE 'valid' END AS kind
    FROM point_lines LEFT JOIN {sql.LINE_POINTS} USING (file_name, line_no))
GROUP BY file_name"""

INDEX_POINT_FILES_SQL = f"SELECT id, file_name, line_no, x, y FROM {sql.LINE_POINTS}"

EXPORT_FEED_VECTORS_SQL = f"""
SELECT grp AS feed_id, row_number() OVER (PARTITION BY grp ORDER BY id) - 1 AS row_id,
    id AS vector_id, features
FROM {sql.VECTORS}"""
