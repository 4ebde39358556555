"""Read and write score files: ``id,score`` or ``(id,score)`` lines, under ``run_name=<run>``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, regexp_extract, when

from straypoint.sources.text import (
    IDENTIFIER,
    NUMBER,
    filter_parsed,
    percent_decode,
    scan_lines,
    write_lines,
)

_RUN_COLUMN = "run_name string"
_SCORE_LINE = rf"\A *+{IDENTIFIER} *+, *+(?:{NUMBER}|Infinity|NaN) *+\z"

# The folder name that Spark writes for an empty partition value.
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def scan_score_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw score file lines for all runs."""
    return scan_lines(spark, folder, _RUN_COLUMN).fillna({"run_name": ""})


def watch_score_runs(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream ``run_name, line_text`` from score files as they arrive."""
    raw_lines = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
        folder, recursiveFileLookup=True
    )
    path = percent_decode(col("_metadata.file_path"))
    run_name = regexp_extract(
        path, rf"/run_name=(?:{_EMPTY_PARTITION}|([^/]*))/[^/]*\z", 1
    )
    return raw_lines.select(
        percent_decode(run_name).alias("run_name"), expr("value AS line_text")
    )


def parse_score_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line_text`` with the parsed ``id`` and ``score``, both null for malformed lines."""
    text = expr("replace(replace(line_text, '('), ')')")
    return (
        lines.withColumn("line_text", when(text.rlike(_SCORE_LINE), text))
        .selectExpr(
            "*",
            "try_cast(substring_index(line_text, ',', 1) AS bigint) AS id",
            "try_cast(substring_index(line_text, ',', -1) AS double) AS score",
        )
        .drop("line_text")
    )


def parse_valid_scores(lines: DataFrame) -> DataFrame:
    """Parse lines with :func:`parse_score_lines` and drop the malformed ones."""
    return filter_parsed(parse_score_lines(lines), col("id").isNotNull())


def latest_scores(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``id, score`` from each ID's last valid line, by file name and line number."""
    latest_score = expr("max_by(score, struct(file_name, line_no)) AS score")
    return parse_valid_scores(lines).groupBy("id", *by).agg(latest_score)


def read_latest_scores(spark: SparkSession, folder: str, run_name: str) -> DataFrame:
    """Read the latest ``id, score`` rows for one run, pruning the other runs' partitions."""
    return latest_scores(
        scan_lines(spark, folder, _RUN_COLUMN, col("run_name") == run_name)
    )


def read_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``id, score`` from each valid line in a folder of score files."""
    return parse_valid_scores(spark.read.text(folder).toDF("line_text"))


def write_scores(
    scores: DataFrame, value: str, folder: str, mode: str = "errorifexists"
) -> None:
    """Write ``id,value`` for each row whose value is not null."""
    line = concat_ws(",", col("id").cast("string"), col(value).cast("string"))
    write_lines(scores.filter(col(value).isNotNull()), line, folder, mode)
