import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.corpus import (
    create_docs_df,
    replace_random_words,
    generate_text,
    collect_sorted_rows,
)

ITEM = generate_text(30, 1)
FOOTER = "a footer that many documents end with"
TEXTS = [
    f"{generate_text(200, 2)}\n{FOOTER}",
    f"{generate_text(200, 2)}\n{FOOTER}",
    f"{replace_random_words(generate_text(200, 2), 2, 3)}\n{FOOTER}",
    f"{generate_text(200, 4)}\n{FOOTER}.",
    f"{generate_text(50, 5)} {replace_random_words(ITEM, 3, 6)} {generate_text(50, 7)}",
    # "grumpkin" is a made-up insult.
    f"{generate_text(50, 8)} grumpkin",
    None,
    "",
    generate_text(40_000, 9),
    *(f"{generate_text(12, 100 + n)} {'grumpkin' * (n % 2)}" for n in range(9, 200)),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("corpus")
    docs_df = create_docs_df(spark, TEXTS)
    column_names = (
        "score kept row removed_lines a`b.c token_ids n_tokens round_trips".split()
    )
    conflicting_cols = [lit("mine").alias(name) for name in column_names]
    input_df = docs_df.select(
        "*", length("text").cast("long").alias("n_chars"), *conflicting_cols
    )
    input_df.union(input_df.filter("doc_id = 3")).write.parquet(
        f"{tables_dir}/documents.parquet"
    )
    labels_df = docs_df.filter("doc_id >= 9").selectExpr(
        "doc_id", "int(doc_id % 2) AS toxic"
    )
    labels_df.write.parquet(f"{tables_dir}/labels.parquet")
    create_docs_df(spark, [ITEM]).toDF("item_id", "text").write.parquet(
        f"{tables_dir}/benchmark.parquet"
    )
    return str(tables_dir)


def test_pipeline_applies_all_stages(spark, tables):
    rows = collect_sorted_rows(corpus_pipeline.run(spark, tables))
    assert [row["doc_id"] for row in rows] == [0, 3, 3, 6, 7, 8, *range(10, 200, 2)]
    assert [row["text"] for row in rows[:5]] == [
        TEXTS[0],
        generate_text(200, 4),
        generate_text(200, 4),
        None,
        "",
    ]
    for row in rows:
        assert row["n_chars"] == (None if row["text"] is None else len(row["text"]))
        assert row["round_trips"] and row["n_tokens"] == len(row["token_ids"])
        assert (
            row["score"] == row["kept"] == row["row"] == row["removed_lines"] == "mine"
        )
        assert row["a`b.c"] == "mine"


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_preserves_schema_on_empty_input(spark, tables, name):
    docs_df = spark.read.parquet(f"{tables}/documents.parquet").filter("doc_id < 0")
    docs_df = docs_df.drop("token_ids", "round_trips", "n_tokens")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, tables)
    assert result_df.collect() == []
    assert (
        result_df.drop("token_ids", "round_trips", "n_tokens").dtypes == docs_df.dtypes
    )
