"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "a",
    "a" * 5001,
    "I'm sure they'll've said: 'tis   John's, isn't it?  'S 'll''s\n's",
    "before<|endoftext|>after <|endoftext|> <|endoftext|><|endoftext|>  <|endoftext",
    "|> naïve Ünïcödé ß İ ǅ ٣٤ ½ Ⅷ 日本語のテキスト 👩‍👩‍👧 e\u0301 \U00010d50",
    "nul\x00byte \x1c\x1f \x85\xa0\u2028\u3000 x \u200b\ufeff\U0010ffff ",
    "12345678901234567890 3.14 1,000 -- !!! ... \\n",
    "trailing'",
    "s leading",
]


def create_docs_df(
    spark: SparkSession, texts: Sequence[str | None], ids=None
) -> DataFrame:
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    )


def collect_sorted_rows(df: DataFrame, sort_key: str = "doc_id") -> list[dict]:
    """Collect all rows as dicts, ordered by ``sort_key`` with nulls last."""
    return df.toArrow().sort_by(sort_key).to_pylist()


def load_sample_texts(tables_dir: str) -> list[str]:
    return (
        pq.read_table(f"{tables_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def generate_words(n_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(3, 11)))
        for _ in range(n_words)
    ]


def generate_text(n_words: int, seed: int) -> str:
    return " ".join(generate_words(n_words, seed))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` randomly chosen words with newly generated ones."""
    words = text.split(" ")
    indices = random.Random(seed).sample(range(len(words)), n_edits)
    for index, word in zip(indices, generate_words(n_edits, seed + 10**6)):
        words[index] = word
    return " ".join(words)


def connected_components(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the smallest node ID in each node's connected component."""
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return labels
