"""Pipeline that cleans raw documents and tokenizes them for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and
``benchmark`` tables, and processes the full output of the previous stage. All stages except the
last preserve the input columns, whatever their names. In every stage, empty input produces empty
output, text is never truncated, null and empty texts pass through unless documented otherwise, and
identical rows are either all kept or all dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from straypoint.llm.bpe import encode
from straypoint.llm.decontamination import find_contamination
from straypoint.llm.jobs import train_toxicity_model
from straypoint.llm.line_dedup import remove_repeated_lines
from straypoint.llm.near_dedup import find_near_duplicates
from straypoint.llm.texts import column
from straypoint.llm.vocabulary import Vocabulary
from straypoint.plans.scratch import materialize_result, store
from straypoint.sources.tables import Tables


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct so that operator outputs cannot overwrite input columns."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``.

    Nothing is dropped if there are no toxic labels.
    """
    scored = train_toxicity_model(spark, docs, sf_dir).score(_pack_rows(docs))
    return scored.filter("predicted = 0").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank.

    ``n_chars``, if present, is recomputed for modified documents.
    """
    non_text_cols = [name for name in docs.columns if name != "text"]
    packed = docs.select(
        "doc_id", "text", struct(*map(column, non_text_cols)).alias("row")
    )
    is_changed = size("removed_lines") > 0
    cleaned = remove_repeated_lines(packed).filter(
        ~is_changed | col("text").rlike(r"\S")
    )
    columns = {name: col("row")[name] for name in non_text_cols} | {"text": col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = when(is_changed, length("text")).otherwise(
            columns["n_chars"]
        )
    return cleaned.select(*(columns[name].alias(name) for name in docs.columns))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Documents are linked at a similarity threshold of 80% over their five-word shingles.
    """
    return find_near_duplicates(_pack_rows(docs)).filter("kept").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a ``benchmark`` item."""
    flagged = find_contamination(
        _pack_rows(docs), Tables(spark, sf_dir).read("benchmark")
    )
    return flagged.filter("NOT contaminated").select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode to the text).

    Null text produces no tokens. Existing columns with these names are replaced.
    """
    return encode(docs, Vocabulary.load(), decoded="round_trips").withColumns(
        {
            "round_trips": col("round_trips") == coalesce("text", lit("")),
            "n_tokens": size("token_ids").cast("long"),
        }
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing intermediate results to Parquet."""

    def apply_stages() -> DataFrame:
        docs = Tables(spark, sf_dir).read("documents")
        for _, stage in STAGES[:-1]:
            docs = store(spark, stage(spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return materialize_result(spark, apply_stages)
