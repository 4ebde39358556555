"""Read and write headerless point files with one comma-separated vector per line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat_ws, size, split, trim, when

from straypoint.functions.vectors import all_finite
from straypoint.sources.text import (
    NUMBER,
    filter_parsed,
    read_lines,
    with_line_origins,
    write_lines,
)

LINE_CLASSES = ("blank", "wrong_width", "not_numeric", "not_finite", "valid")
INVALID_POLICIES = ("quarantine", "drop", "error")

_FIELD = rf" *+(?:{NUMBER}|NaN|-?Infinity) *+"


def classify_point_lines(lines: DataFrame, dims: int) -> DataFrame:
    """Add the parsed ``features`` and ``line_class``, the first match in ``LINE_CLASSES``."""
    if dims < 1:
        raise ValueError(f"dims must be at least 1, not {dims}")
    text = col("line_text")
    is_numeric = text.rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{dims - 1}}}+\z")
    line_class = (
        when(all_finite("features"), "valid")
        .when(col("features").isNotNull(), "not_finite")
        .when(trim(text) == "", "blank")
        .when(size(split(text, ",")) != dims, "wrong_width")
        .otherwise("not_numeric")
    )
    features = when(is_numeric, split(text, ",").try_cast("array<double>"))
    return lines.withColumn("features", features).withColumn("line_class", line_class)


def handle_invalid(
    invalid_rows: DataFrame, on_invalid: str, quarantine_dir: str | None
) -> None:
    """Quarantine invalid rows, drop them, or raise if any exist, depending on ``on_invalid``."""
    if on_invalid not in INVALID_POLICIES:
        raise ValueError(
            f"on_invalid must be one of {INVALID_POLICIES}, not {on_invalid!r}"
        )
    if on_invalid == "quarantine":
        if quarantine_dir is None:
            raise ValueError("on_invalid='quarantine' needs a quarantine folder")
        invalid_rows.write.mode("overwrite").parquet(quarantine_dir)
    elif on_invalid == "error" and (example := invalid_rows.first()) is not None:
        raise ValueError(f"not a valid point: {example.asDict()}")


def valid_points(classified: DataFrame) -> DataFrame:
    """Return ``id, features`` for valid lines. Requires a ``position`` column."""
    return filter_parsed(
        classified.selectExpr("position AS id", "features"), all_finite("features")
    )


def rejected_lines(
    classified: DataFrame, origins: DataFrame | None = None
) -> DataFrame:
    rejected = with_line_origins(classified.filter("line_class != 'valid'"), origins)
    return rejected.select("file_name", "line_no", "line_text", "line_class")


def read_points(
    spark: SparkSession,
    folder: str,
    dims: int = 2,
    on_invalid: str = "error",
    quarantine_dir: str | None = None,
    origins: DataFrame | None = None,
) -> DataFrame:
    """Read a folder of point files as ``id, features``.

    A point's ID is its line's position across all files. Rejected lines also consume an ID, so
    IDs can always be traced back to source lines.

    Args:
        origins: for merged files, maps each ``position`` to the original ``file_name`` and
            ``line_no``, used when reporting rejected lines.
    """
    classified = classify_point_lines(read_lines(spark, folder), dims)
    handle_invalid(rejected_lines(classified, origins), on_invalid, quarantine_dir)
    return valid_points(classified)


def write_points(
    points: DataFrame,
    folder: str,
    mode: str = "errorifexists",
    order: Sequence[str] = ("id",),
    by: Sequence[str] = (),
) -> None:
    """Write ``features`` at full precision, sorted by ``order`` and partitioned by ``by``."""
    line = array_join(col("features").cast("array<string>"), ",")
    write_lines(points, line, folder, mode, order, by)


def write_indexed_points(
    points: DataFrame, folder: str, mode: str = "errorifexists"
) -> None:
    """Write lines prefixed with the point ID, so scores can be joined back regardless of order."""
    line = concat_ws(
        ",", col("id").cast("string"), col("features").cast("array<string>")
    )
    write_lines(points, line, folder, mode)


def read_table(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read headerless CSV files, applying ``schema`` by position. Blank lines are skipped."""
    return spark.read.schema(schema).csv(folder, mode="FAILFAST")
