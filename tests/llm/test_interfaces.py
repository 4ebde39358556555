"""Contract tests for how every operator handles its input DataFrame."""

import pytest
from pyspark.sql.functions import expr, lit

from straypoint.llm.bpe import decode, encode
from straypoint.llm.decontamination import find_contamination
from straypoint.llm.embedding_dedup import find_near_duplicate_embeddings
from straypoint.llm.language import LanguageModel
from straypoint.llm.licenses import scan_licenses
from straypoint.llm.line_dedup import remove_repeated_lines
from straypoint.llm.near_dedup import find_near_duplicates
from straypoint.llm.periodic_runs import collapse_runs
from straypoint.llm.substring_dedup import remove_repeated_passages
from straypoint.llm.token_counts import count_tokens
from straypoint.llm.toxicity import ToxicityModel
from straypoint.llm.url_filter import filter_urls
from straypoint.llm.vocabulary import Vocabulary
from tests.llm.corpus import create_docs_df, generate_text, collect_sorted_rows

OPERATORS = {
    "token_ids decoded": lambda df: decode(
        encode(df, Vocabulary.load()), Vocabulary.load()
    ),
    "n_words detections licenses score": scan_licenses,
    "lang_pred score": lambda df: LanguageModel.fit(df).predict(df),
    "score predicted": lambda df: ToxicityModel.fit(df, df).score(df),
    "n_links component_id kept": lambda df: find_near_duplicate_embeddings(
        df, "doc_id"
    ),
    "n_shingles component_id kept": find_near_duplicates,
    "n_tokens": lambda df: count_tokens(df, Vocabulary.load()),
    "removed_lines": remove_repeated_lines,
    "host path rule verdict": lambda df: filter_urls(df, df),
    "contaminated n_items item_id score start_word end_word": (
        lambda df: find_contamination(df, df, item_key="doc_id")
    ),
    "n_words n_removed removed_spans kept_text": remove_repeated_passages,
    "n_words runs collapsed_text": collapse_runs,
}
INTERNAL_COLUMN_NAMES = "id key node cell line place id_hash text_hash content_a is_usable _salt top starts bucket a.b"


def wide_rows(spark):
    """Create duplicate and null documents with all internal and output column names."""
    df = create_docs_df(
        spark, [generate_text(20, 1), generate_text(20, 1), None], [1, 1, None]
    )
    column_names = {
        "url",
        *INTERNAL_COLUMN_NAMES.split(),
        *" ".join(OPERATORS).upper().split(),
    }
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in sorted(column_names)),
        expr("'en' AS lang"),
        expr("int(doc_id) AS toxic"),
        expr("array(double(doc_id), 2d) AS embedding"),
    )


@pytest.mark.parametrize("added", OPERATORS)
def test_overwrites_only_output_columns(spark, added):
    df = wide_rows(spark)
    result = OPERATORS[added](df)
    passthrough_columns = [
        name for name in df.columns if name.lower() not in added.split()
    ]
    assert sorted(result.columns) == sorted([*passthrough_columns, *added.split()])
    input_rows = collect_sorted_rows(df)
    output_rows = collect_sorted_rows(result)
    for input_row, output_row in zip(input_rows, output_rows, strict=True):
        assert [output_row[name] for name in passthrough_columns] == [
            input_row[name] for name in passthrough_columns
        ]
    assert output_rows[0] == output_rows[1]
    assert all(row[name] != "mine" for row in output_rows for name in added.split())


@pytest.mark.parametrize("added", OPERATORS)
def test_empty_input_returns_no_rows(spark, added):
    assert OPERATORS[added](wide_rows(spark).limit(0)).collect() == []
