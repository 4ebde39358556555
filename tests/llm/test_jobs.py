"""Tests for the built-in jobs, using synthetic tables with known expected results."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from straypoint.llm import jobs
from tests.llm.corpus import (
    create_docs_df,
    replace_random_words,
    generate_text,
    collect_sorted_rows,
)

ITEM = generate_text(30, 1)
LINE = generate_text(8, 2)
# "grumpkin" is a made-up insult.
TEXTS = [
    f"{LINE}\nfirst",
    f"{LINE}!\nsecond",
    f"{generate_text(9, 3)} {replace_random_words(ITEM, 4, 4)}",
]
TEXTS += [f"{generate_text(12, 100 + n)} {'grumpkin' * (n % 2)}" for n in range(3, 149)]
TEXTS += [f"{generate_text(12, 5)} grumpkin " * 3000]


def write_tables(spark, output_dir, flip: bool) -> str:
    """Write the test tables as Parquet. ``flip`` inverts the label and language of held-out documents."""
    label = ((col("doc_id") + (jobs.is_held_out() & flip).cast("int")) % 2).cast("int")
    docs_df = create_docs_df(spark, TEXTS)
    vectors = [(n, [1.0, 0.3 * n, 0.0], n // 3) for n in range(4)]
    schema = "vec_id bigint, embedding array<float>, label int"
    tables = {
        "documents": docs_df.withColumn("lang", label.cast("string")),
        "labels": docs_df.select("doc_id", label.alias("toxic")),
        "benchmark": create_docs_df(spark, [ITEM], [7]).toDF("item_id", "text"),
        "embeddings": spark.createDataFrame(vectors, schema),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("planted"), flip=False)


def test_embeddings_are_grouped_transitively_within_label(spark, tables):
    rows = sorted(jobs.group_near_embeddings(spark, tables).collect())
    assert rows == [
        (0, 1, 0, True),
        (1, 2, 0, False),
        (2, 1, 0, False),
        (3, 0, 3, True),
    ]


def test_removes_duplicate_line_with_one_extra_character(spark, tables):
    changed_df = jobs.dedup_document_lines(spark, tables).filter("n_removed > 0")
    assert changed_df.collect() == [(1, "second", 1)]


def test_detects_edited_benchmark_item(spark, tables):
    leaks_df = jobs.find_benchmark_leaks(spark, tables).filter("contaminated")
    assert leaks_df.select("doc_id", "item_id").collect() == [(2, 7)]


@pytest.mark.parametrize("job", [jobs.identify_languages, jobs.score_toxicity])
def test_held_out_labels_do_not_leak_into_training(spark, tables, tmp_path, job):
    assert collect_sorted_rows(job(spark, tables)) == collect_sorted_rows(
        job(spark, write_tables(spark, tmp_path, True))
    )


def test_predicts_toxicity_for_short_and_long_texts(spark, tables):
    predicted = [
        row["predicted"]
        for row in collect_sorted_rows(jobs.score_toxicity(spark, tables))
    ]
    assert predicted[3:] == (np.arange(3, 150) % 2).tolist()
