"""Read and write folders of text files as DataFrames with one row per line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    replace,
    struct,
    url_decode,
    when,
)

from straypoint.plans.folders import list_names
from straypoint.plans.joins import join_within_groups, lookup_join
from straypoint.plans.limits import default_partitions
from straypoint.plans.scratch import materialize

# ASCII decimal numbers. Possessive quantifiers keep matching linear on any input.
UNSIGNED_NUMBER = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
NUMBER = rf"[+-]?+{UNSIGNED_NUMBER}"
IDENTIFIER = r"[0-9]{1,18}+"

# Spark pads part file numbers to five digits, so more files would not sort correctly by name.
MAX_ORDERED_FILES = 100_000

# Conservative size estimate for a row containing a file path, in 8-byte words.
PATH_WIDTH = 64


def scan_lines(
    spark: SparkSession,
    folder: str,
    partition_schema: str | None = None,
    partition_filter: Column | None = None,
    recursive: bool = False,
) -> DataFrame:
    """Read all text files in a folder as ``file_name, line_no, line_text``.

    Here ``line_no`` is only a sort key, which adds no cost; :func:`read_lines` computes actual
    line numbers.

    Args:
        partition_schema: name and type of the partition column in ``<name>=<value>`` subfolders.
        partition_filter: a predicate on that column, used for partition pruning.
        recursive: read all subfolders, regardless of their names.
    """
    schema = f"value string, {partition_schema}" if partition_schema else "value string"
    if partition_schema and list_names(spark, folder) == ["_SUCCESS"]:
        metadata_schema = "_metadata struct<file_path string, file_block_start bigint>"
        raw_lines = spark.createDataFrame([], f"{schema}, {metadata_schema}")
    else:
        raw_lines = spark.read.schema(schema).text(
            folder, recursiveFileLookup=recursive
        )
    if partition_filter is not None:
        raw_lines = raw_lines.filter(partition_filter)
    return raw_lines.select(
        *(name for name in raw_lines.columns if name not in ("value", "_metadata")),
        percent_decode(col("_metadata.file_path")).alias("file_name"),
        expr(
            "struct(_metadata.file_block_start AS split, monotonically_increasing_id() AS serial)"
        ).alias("line_no"),
        col("value").alias("line_text"),
    )


def read_lines(
    spark: SparkSession, folder: str, partition_schema: str | None = None
) -> DataFrame:
    """Read like :func:`scan_lines`, with a zero-based ``line_no`` per file and a ``position``.

    ``position`` is a zero-based index across the files of the folder, or of each subfolder, in
    bytewise name order. Lines are not shuffled: each is numbered within its input split, then
    offset by the number of lines in the preceding splits.
    """
    lines = materialize(scan_lines(spark, folder, partition_schema)).select(
        "*", "line_no.*"
    )
    partition_cols = lines.columns[: lines.columns.index("file_name")]
    splits = lines.groupBy(*partition_cols, "file_name", "split").agg(
        count("*").alias("n_lines"), F.min("serial").alias("first_serial")
    )
    # These windows see one row per split, no more than the driver already lists to plan the scan.
    split_window = Window.partitionBy(*partition_cols).orderBy("file_name", "split")
    file_window = Window.partitionBy(*partition_cols, "file_name")
    split_start = F.sum("n_lines").over(split_window) - col("n_lines")
    offsets = splits.withColumn("start", split_start).select(
        "file_name",
        "split",
        expr("start - first_serial AS shift"),
        F.min("start").over(file_window).alias("file_start"),
    )
    return lookup_join(
        lines, offsets, ["file_name", "split"], table_width=PATH_WIDTH
    ).selectExpr(
        *partition_cols,
        "file_name",
        "serial + shift - file_start AS line_no",
        "line_text",
        "serial + shift AS position",
    )


def with_line_origins(lines: DataFrame, origins: DataFrame | None) -> DataFrame:
    """Replace ``file_name`` and ``line_no`` with those in ``origins``, joined on ``position``."""
    if origins is None:
        return lines
    locations = origins.select("position", "file_name", "line_no")
    return join_within_groups(
        lines.drop("file_name", "line_no"), locations, ["position"], how="left"
    )


def filter_parsed(parsed: DataFrame, condition: Column) -> DataFrame:
    """Filter on parsed columns without predicate pushdown, which would repeat the parsing."""
    return parsed.select(inline(when(condition, array(struct(*parsed.columns)))))


def percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def write_lines(
    df: DataFrame,
    line: Column,
    folder: str,
    mode: str = "errorifexists",
    order: Sequence[str] = (),
    partition_by: Sequence[str] = (),
) -> None:
    """Write one line per row, using the given Spark save mode.

    If ``order`` is set, reading the files in name order yields lines sorted by those columns.
    """
    if order:
        n_files = min(default_partitions(df.sparkSession), MAX_ORDERED_FILES)
        sort_keys = [*partition_by, *order]
        df = df.repartitionByRange(n_files, *sort_keys).sortWithinPartitions(*sort_keys)
    writer = df.select(*partition_by, line.alias("value")).write.partitionBy(
        *partition_by
    )
    writer.mode(mode).option("partitionOverwriteMode", "static").text(folder)
