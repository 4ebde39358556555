"""Exact and fuzzy (edit distance 1) line deduplication using DataFrame functions.

Two lines are one edit apart if and only if their deletion neighbourhoods intersect (Bocek et al.,
2007): deleting the same position from both gives the same *variant*, or deleting a character from
one gives the other. Each variant is hashed with its position to form a join key. All lines sharing
a key are within one edit of each other, so each is verified only against the earliest.

A line has one variant per character. Two lossless filters prune variants that cannot match:

1. A single edit leaves either the first or the second half of a line unchanged, so only lines that
   share a half with a different line are candidates.
2. Positions are grouped into blocks, and variants are generated only for blocks whose *context*
   (the rest of the line) also occurs in a different line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    inline,
    length,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from straypoint.llm.frames import (
    SizedTable,
    attach,
    digest,
    document_keys,
    select_keyed_texts,
)
from straypoint.llm.texts import column, clean_text_column

LINE = ("line_a", "line_b")
CONTEXT = ("context_a", "context_b")
MAX_CHARACTER_BYTES = 4
MIN_BLOCK = 16


def remove_repeated_lines(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_fuzzy_chars: int | None = 20,
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add their zero-based numbers as ``removed_lines``.

    Lines are split on line feeds and ordered by ``key`` and line number. A line is removed if it
    equals an earlier line in any document. It is also removed if an earlier line, retained or not,
    differs by one character insertion, deletion or substitution and both have at least
    ``min_fuzzy_chars`` characters; in shorter lines, one edit tends to change the meaning. Pass
    None to remove only exact duplicates.

    Lines are compared in full regardless of length. Blank lines are always kept, null and empty
    texts are unchanged, and a text with all lines removed becomes empty. Duplicate rows count as
    one document and get identical results. Null keys sort first, and ties are broken by text hash.
    """
    texts_df = select_keyed_texts(docs, key, text)
    removals = SizedTable.computed(
        docs.sparkSession,
        lambda: _collect_line_numbers(
            _find_duplicate_lines(texts_df, min_fuzzy_chars), "removed_lines"
        ),
        "4 * size(removed_lines)",
    )
    removed_lines = col("removed_lines")

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), F.size(lines) - 1), removed_lines
        )
        return array_join(transform(retained_indices, lambda index: lines[index]), "\n")

    deduped_text = when(removed_lines.isNull(), column(text)).otherwise(
        _apply_to_lines(clean_text_column(text), rebuild_text)
    )
    return attach(docs, removals, document_keys(key, text)).withColumns(
        {text: deduped_text, "removed_lines": coalesce(removed_lines, array())}
    )


def _apply_to_lines(text: Column, func) -> Column:
    """Apply ``func`` to the array of lines, splitting once however often the array is referenced."""
    return transform(array(split(text, "\n")), func)[0]


def _collect_line_numbers(locations_df: DataFrame, output_col: str) -> DataFrame:
    """Aggregate line locations (``place``) into a sorted array of line numbers per document."""
    return locations_df.groupBy(
        xxhash64("place.id").alias("id_hash"), col("place.text_hash").alias("text_hash")
    ).agg(sort_array(collect_set("place.number")).alias(output_col))


def _find_duplicate_lines(
    texts_df: DataFrame, min_fuzzy_chars: int | None
) -> DataFrame:
    """Return the location (``place``) of every duplicate line to remove."""
    lines_df = texts_df.selectExpr(
        "id", "text_hash", r"posexplode(split(text, '\n')) AS (number, line)"
    )
    lines_df = lines_df.filter(r"ascii(line) > 32 OR line RLIKE '\\S'")
    location = struct("id", "text_hash", "number").alias("place")
    occurrences_df = SizedTable.of(
        lines_df.select(location, *digest("line", "line"), _prefix_suffix_hashes())
    ).rows
    distinct_df = SizedTable.of(
        occurrences_df.groupBy(*LINE).agg(
            F.min("place").alias("place"),
            expr("count(*) AS n"),
            expr("first(halves) halves"),
        )
    ).rows
    duplicate_groups = SizedTable.of(
        distinct_df.filter("n > 1").selectExpr(*LINE, "place AS earliest"),
        "8 + nvl(octet_length(string(earliest.id)), 0)",
    )
    exact_duplicates_df = duplicate_groups.joined_to(
        occurrences_df.drop("halves"), *LINE
    ).filter("place > earliest")
    if min_fuzzy_chars is None:
        return exact_duplicates_df.select("place")
    candidates_df = _load_fuzzy_candidates(distinct_df, texts_df).filter(
        length("line") >= min_fuzzy_chars
    )
    return exact_duplicates_df.select("place").union(
        _find_fuzzy_duplicates(SizedTable.of(candidates_df).rows)
    )


def _prefix_suffix_hashes() -> Column:
    """Hash a line's prefix and suffix so that lines one edit apart share at least one hash.

    The common prefix and suffix of such lines cover all but at most four bytes of the longer one.
    The hashed length is rounded down coarsely so that both lines use the same value; near a
    rounding boundary, both lengths are hashed.
    """
    line_bytes = col("line").cast("binary")
    hashes = []
    for deleted_bytes in (0, MAX_CHARACTER_BYTES):
        size = expr(
            f"int(greatest(octet_length(line) - {deleted_bytes}, 0) div 16 * 8)"
        )
        hashes += [
            xxhash64(start, substring(line_bytes, start, size))
            for start in (lit(1), -size)
        ]
    return array_distinct(array(*hashes)).alias("halves")


def _filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once."""
    duplicate_keys_df = df.groupBy(key).count().filter("count > 1").select(key)
    return SizedTable.of(duplicate_keys_df).joined_to(df, key, how="left_semi")


def _load_fuzzy_candidates(distinct_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Re-read candidate ``place, line`` rows from the documents to avoid shuffling other lines."""
    half_hashes_df = distinct_df.select("place", explode("halves").alias("half"))
    candidates = SizedTable.of(
        _collect_line_numbers(
            _filter_duplicate_keys(half_hashes_df, "half"), "numbers"
        ),
        "4 * size(numbers)",
    )

    def select_candidates(lines: Column) -> Column:
        return transform(
            "numbers", lambda n: struct(n.alias("number"), lines[n].alias("line"))
        )

    return (
        candidates.joined_to(texts_df, "id_hash", "text_hash")
        .select(
            "id", "text_hash", inline(_apply_to_lines(col("text"), select_candidates))
        )
        .select(struct("id", "text_hash", "number").alias("place"), "line")
        .distinct()
    )


def _find_fuzzy_duplicates(lines_df: DataFrame) -> DataFrame:
    """Return the location (``place``) of each distinct line one edit away from an earlier line."""
    variants_df = (
        _filter_duplicate_keys(_blocks(lines_df), "context_a")
        .selectExpr("*", "explode(sequence(0, length(window) - cut)) AS at")
        .selectExpr(
            "*",
            "xxhash64(at, left(window, at), substr(window, at + cut + 1)) AS variant",
        )
    )
    # Lines sharing a key differ in only one character, so the alphabet bounds the partition size.
    earliest = F.min(struct("place", "window")).over(
        Window.partitionBy(*CONTEXT, "variant")
    )
    return (
        variants_df.withColumn("earliest", earliest)
        .filter(
            "place > earliest.place AND levenshtein(window, earliest.window, 1) >= 0"
        )
        .select("place")
    )


def _blocks(lines_df: DataFrame) -> DataFrame:
    """Split lines into blocks and return each block's text (``window``) and context hash.

    With ``cut`` = 1, a variant deletes the character at a position. With ``cut`` = 0, it is the
    unchanged line, which matches any line with a character inserted there. Block size grows with
    the square root of the line length, which avoids quadratic cost on very long lines.
    """
    blocks_df = (
        lines_df.selectExpr(
            "place", "line", "length(line) AS n", "explode(array(0, 1)) AS cut"
        )
        .selectExpr("*", f"greatest({MIN_BLOCK}, int(2 * sqrt(n - cut))) AS block")
        .selectExpr("*", "explode(sequence(0, n - cut, block)) AS start")
        .selectExpr("*", "least(start + block - 1 + cut, n) AS end")
    )
    context_cols = map(
        expr, ("n - cut", "start", "left(line, start)", "substr(line, end + 1)")
    )
    block_text = expr("substr(line, start + 1, end - start) AS window")
    return blocks_df.select(
        "place", "cut", block_text, *digest("context", *context_cols)
    )
