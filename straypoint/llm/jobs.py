"""Predefined jobs that each apply one corpus operator to a whole table in ``tables_dir``.

They read ``documents (doc_id, text, lang)``, ``labels (doc_id, toxic)``, ``pages (page_id, url)``,
``embeddings (vec_id, embedding, label)`` and ``benchmark (item_id, text)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    crc32,
    expr,
    lit,
    regexp_replace,
    sha2,
    size,
    struct,
    trim,
)

from straypoint.llm.bpe import encode
from straypoint.llm.decontamination import find_contamination
from straypoint.llm.embedding_dedup import find_near_duplicate_embeddings
from straypoint.llm.language import LanguageModel
from straypoint.llm.license_rules import COMMON_TITLE_RULES
from straypoint.llm.licenses import scan_licenses
from straypoint.llm.line_dedup import remove_repeated_lines
from straypoint.llm.manifest import audit_rows, build_manifest
from straypoint.llm.near_dedup import find_near_duplicates
from straypoint.llm.periodic_runs import collapse_runs
from straypoint.llm.substring_dedup import remove_repeated_passages
from straypoint.llm.token_counts import count_tokens
from straypoint.llm.toxicity import ToxicityModel
from straypoint.llm.url_filter import filter_urls
from straypoint.llm.vocabulary import Vocabulary
from straypoint.sources.tables import Tables

SITE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
# Columns covered by a manifest, in addition to the id.
DOCUMENT_FIELDS = ("source", "lang", "n_chars", "text")


def is_held_out() -> Column:
    """Flag the 20% of documents that are held out from model training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def tokenize_documents(
    spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return checksums for comparing runs."""
    docs = Tables(spark, tables_dir).read("documents")
    token_ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return encode(docs, Vocabulary.load(tokenizer_file), decoded="decoded").select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(token_ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def count_document_tokens(
    spark: SparkSession,
    tables_dir: str,
    tokenizer_file: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    docs = Tables(spark, tables_dir).read("documents")
    return count_tokens(docs, Vocabulary.load(tokenizer_file)).select(
        "doc_id",
        expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def report_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each document's licenses, and where it mentions any of the four most common ones.

    Those four are counted wherever they appear, even within a more specific license statement.
    """
    rule_names = [rule.name for rule in COMMON_TITLE_RULES]
    return (
        scan_licenses(Tables(spark, tables_dir).read("documents"))
        .withColumn(
            "base",
            F.filter("detections", lambda detection: detection.rule.isin(rule_names)),
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "array_min(base.start_word) AS first_word",
            "array_max(base.start_word) AS last_word",
            "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
            "array_join(array_sort(array_union(base.label, licenses)), ',') AS labels",
            "score",
        )
    )


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a language classifier on 80% of the documents and run it on all of them."""
    docs = (
        Tables(spark, tables_dir)
        .read("documents")
        .withColumn("held_out", is_held_out())
    )
    model = LanguageModel.fit(docs.filter("NOT held_out"))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> ToxicityModel:
    """Train a toxicity model on the labelled documents that are not held out."""
    return ToxicityModel.fit(
        docs, Tables(spark, tables_dir).read("labels").filter(~is_held_out())
    )


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a toxicity model on 80% of the labels and score every document."""
    docs = Tables(spark, tables_dir).read("documents")
    scored_df = train_toxicity_model(spark, docs, tables_dir).score(docs)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each page according to ``SITE_RULES``; pages matching no rule are allowed."""
    rule_structs = array(*(struct(*map(lit, rule)) for rule in SITE_RULES))
    rules = spark.tvf.inline(rule_structs).toDF("host", "path", "verdict")
    pages = Tables(spark, tables_dir).read("pages").select("page_id", "url")
    return filter_urls(pages, rules).drop("url")


def group_near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link same-label embeddings with cosine similarity >= 0.93, and flag one to keep per group."""
    embeddings = Tables(spark, tables_dir).read("embeddings")
    grouped_df = find_near_duplicate_embeddings(
        embeddings, by=["label"], threshold=0.93
    )
    return grouped_df.select("vec_id", "n_links", "component_id", "kept")


def group_near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link documents that share 80% of their four-word shingles, and flag one to keep per group."""
    grouped_df = find_near_duplicates(
        Tables(spark, tables_dir).read("documents"), shingle_words=4
    )
    return grouped_df.select("doc_id", "n_shingles", "component_id", "kept")


def dedup_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every document with duplicate lines removed, keeping the first occurrence."""
    deduplicated_df = remove_repeated_lines(Tables(spark, tables_dir).read("documents"))
    return deduplicated_df.selectExpr(
        "doc_id", "text", "bigint(size(removed_lines)) AS n_removed"
    )


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with the matching item and its position."""
    tables = Tables(spark, tables_dir)
    return find_contamination(
        tables.read("documents"), tables.read("benchmark")
    ).select(
        "doc_id",
        "contaminated",
        "score",
        "n_items",
        "item_id",
        "start_word",
        "end_word",
    )


def dedup_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the words in 13-grams duplicated from earlier documents, and hash the remaining text."""
    deduplicated_df = remove_repeated_passages(
        Tables(spark, tables_dir).read("documents")
    )
    kept_text_hash = _normalized_text_hash("kept_text").alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", kept_text_hash)


def audit_delivery(released_df: DataFrame, delivered_df: DataFrame) -> DataFrame:
    """Verify each delivered document against the release manifest, which is sharded by language."""
    manifest = build_manifest(released_df, DOCUMENT_FIELDS, shard="lang")
    return audit_rows(delivered_df, manifest, DOCUMENT_FIELDS).selectExpr(
        *("key AS doc_id", "leaf", "subroot", "root"),
        "sha2(lower(array_join(transform(siblings, bytes -> hex(bytes)), '')), 256) proof_sha256",
        *("folded_root", "verified"),
    )


def report_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's most repeated run, and hashes of all runs and the collapsed text."""
    has_more_repeats = "run.length * top.period > top.length * run.period"
    top_run_expr = (
        f"aggregate(runs, get(runs, 0), (top, run) -> if({has_more_repeats}, run, top))"
    )
    run_lines_expr = r"transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n'))"
    return (
        collapse_runs(docs.select("doc_id", "text"))
        .withColumn("top", expr(top_run_expr))
        .select(
            "doc_id",
            expr("bigint(size(runs)) AS n_runs"),
            "top.*",
            expr("1000 * top.length div top.period AS exponent_milli"),
            expr(f"sha2(array_join({run_lines_expr}, ''), 256) AS runs_sha256"),
            _normalized_text_hash("collapsed_text").alias("collapsed_sha256"),
        )
    )


def _normalized_text_hash(text_col: str) -> Column:
    """Return the SHA-256 of the text after trimming and collapsing whitespace to single spaces."""
    return sha2(trim(regexp_replace(text_col, r"[\t-\r ]{2,}|[\t-\r]", " ")), 256)
