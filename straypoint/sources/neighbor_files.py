"""Read and write neighbour lists as lines of ``id[(neighbor,distance),(neighbor,distance),...]``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    regexp_extract_all,
    substring_index,
    when,
)

from straypoint.functions.vectors import all_finite
from straypoint.plans.folders import exists, mark_complete
from straypoint.sources.long_lines import append_long_lines
from straypoint.sources.text import (
    IDENTIFIER,
    UNSIGNED_NUMBER,
    filter_parsed,
    write_lines,
)


def parse_neighbor_lines(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Add ``id``, ``neighbor_ids`` and ``distances``, all null for malformed lines.

    ``strict`` requires IDs of at most 18 digits and finite distances. Otherwise, any output of
    :func:`write_neighbor_lists` is accepted, including any bigint ID and overflowed distances.
    """
    id_pattern = IDENTIFIER if strict else "-?+[0-9]{1,19}+"
    distance_pattern = UNSIGNED_NUMBER if strict else f"(?:{UNSIGNED_NUMBER}|Infinity)"
    entry_pattern = rf"\({id_pattern},{distance_pattern}\)"
    text = col("line_text")
    matches_format = text.rlike(
        rf"\A{id_pattern}\[(?:{entry_pattern}(?:,{entry_pattern})*+)?+\]\z"
    )
    distances = regexp_extract_all(text, lit(r",([^(),]++)\)")).try_cast(
        "array<double>"
    )
    is_valid = all_finite("distances") if strict else col("distances").isNotNull()
    fields = {
        "id": substring_index(text, "[", 1).try_cast("long"),
        "neighbor_ids": regexp_extract_all(text, lit(r"\(([^,]++)")).try_cast(
            "array<long>"
        ),
        "distances": col("distances"),
    }
    parsed = lines.withColumn("distances", when(matches_format, distances))
    return parsed.withColumns(
        {name: when(is_valid, value) for name, value in fields.items()}
    )


def read_neighbor_lists(
    spark: SparkSession, folder: str, strict: bool = True
) -> DataFrame:
    """Read a folder recursively, returning one list per valid line. IDs are not deduplicated."""
    lines = spark.read.text(folder, recursiveFileLookup=True).toDF("line_text")
    parsed = parse_neighbor_lines(lines, strict).select(
        "id", "neighbor_ids", "distances"
    )
    return filter_parsed(parsed, col("id").isNotNull())


def write_neighbor_lists(
    lists: DataFrame,
    folder: str,
    mode: str = "errorifexists",
    pieces: DataFrame | None = None,
) -> None:
    """Write one line per neighbour list, using the given Spark save mode.

    Args:
        pieces: additional lists, split into non-empty chunks ordered by ``piece_no``. Each list is
            written as one line, regardless of length, without being fully loaded into memory.
    """
    entries_sql = (
        "zip_with(neighbor_ids, distances, (n, d) -> concat('(', n, ',', d, ')'))"
    )
    line = expr(f"concat(id, '[', array_join({entries_sql}, ','), ']')")
    if pieces is None or mode == "ignore" and exists(lists.sparkSession, folder):
        write_lines(lists, line, folder, mode)
        return

    text_chunks = pieces.selectExpr(
        "id || '[' AS opening", "piece_no", f"array_join({entries_sql}, ',') AS text"
    )
    # Defer the _SUCCESS marker until the long lines have also been written.
    write_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    lists.select(line).write.options(**write_options).mode(mode).text(folder)
    append_long_lines(text_chunks, folder, separator=",", closing="]")
    mark_complete(lists.sparkSession, folder)
