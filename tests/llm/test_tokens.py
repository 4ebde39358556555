import base64
import hashlib
import os
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from straypoint.llm import jobs
from straypoint.llm.bpe import decode, encode
from straypoint.llm.token_counts import count_tokens
from straypoint.llm.vocabulary import DEFAULT_FILE, Vocabulary, pre_tokenize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_text,
    collect_sorted_rows,
    load_sample_texts,
)

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
FRAGMENTS = [*" \n\t\xa0'stmd1.é語", "re", "ve", "ll", "  ", "<|endoftext|>", "<|"]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


def encode_with_reference(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def split(texts):
    pre_tokens = pre_tokenize(pa.array(texts, pa.string()), [])
    pieces = [
        piece.decode()
        for piece in pre_tokens.distinct.take(pre_tokens.codes).to_pylist()
    ]
    return [
        pieces[start:end]
        for start, end in zip(pre_tokens.offsets, pre_tokens.offsets[1:])
    ]


def pre_tokenize_with_reference(tokenizer, text):
    return [
        text[start:end]
        for _, (start, end) in tokenizer.pre_tokenizer.pre_tokenize_str(text)
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_pre_tokenize_matches_reference(library, texts):
    assert split(texts) == [
        pre_tokenize_with_reference(library, text) for text in texts
    ]


def test_unicode_character_classes_match_reference(library):
    text = "".join(
        chr(code_point)
        for code_point in range(0x32400)
        if not 0xD800 <= code_point < 0xE000
    )
    assert split([text]) == [pre_tokenize_with_reference(library, text)]


def test_token_ids_counts_and_round_trip_on_edge_case_texts(spark, vocabulary, library):
    long_word = "".join(random.Random(0).choices("etaoinshrdlu", k=60_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_word,
        generate_text(20_000, 1),
        "=" * 999,
        "abab" * 300 + "a",
    ]
    encoded_df = count_tokens(
        encode(create_docs_df(spark, texts), vocabulary), vocabulary
    )
    rows = collect_sorted_rows(decode(encoded_df, vocabulary))
    expected = encode_with_reference(library, texts)
    assert [row["token_ids"] for row in rows] == expected
    assert [row["n_tokens"] for row in rows] == list(map(len, expected))
    assert [row["decoded"] for row in rows] == [text or "" for text in texts]


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, vocabulary, library):
    rng = random.Random(0)
    id_lists = [rng.choices(range(300), k=20) for _ in range(50)] + [
        [50256, 10**6, 64],
        [],
    ]
    edge_cases = [None, [None, 64, -1]]
    ids_df = spark.createDataFrame(
        list(enumerate(id_lists + edge_cases)), "doc_id int, token_ids array<int>"
    )
    expected = [
        library.decode(token_ids, skip_special_tokens=False) for token_ids in id_lists
    ] + ["", "a"]
    assert [
        row["decoded"] for row in collect_sorted_rows(decode(ids_df, vocabulary))
    ] == expected


def test_multilingual_rank_file_matches_tiktoken(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)
        }
    special_tokens = {"<|endoftext|>": 50256}
    texts = [*EDGE_CASE_TEXTS, generate_text(5000, 1), "Привет, мир! 안녕"]
    tokenizer = tiktoken.Encoding(
        "many",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
    vocabulary = Vocabulary.load_ranks(path, special_tokens)
    rows = collect_sorted_rows(
        count_tokens(
            encode(create_docs_df(spark, texts), vocabulary, decoded="d"), vocabulary
        )
    )
    for text, row in zip(texts, rows, strict=True):
        ids = tokenizer.encode(text or "", allowed_special="all")
        assert (row["token_ids"], row["n_tokens"], row["d"]) == (
            ids,
            len(ids),
            text or "",
        )


def test_both_file_formats_load_same_vocabulary(vocabulary):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tiktoken_vocabulary = Vocabulary.load_ranks(path, {"<|endoftext|>": 50256})
    assert (tiktoken_vocabulary.merges == vocabulary.merges).all()
    assert tiktoken_vocabulary._replace(merges=None) == vocabulary._replace(merges=None)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_jobs_on_sample_documents(spark, sample_tables, library):
    texts = load_sample_texts(sample_tables)
    digests = collect_sorted_rows(jobs.tokenize_documents(spark, sample_tables))
    counts = collect_sorted_rows(jobs.count_document_tokens(spark, sample_tables))
    expected = encode_with_reference(library, texts)
    for text, ids, digest, count in zip(texts, expected, digests, counts, strict=True):
        assert digest["n_tokens"] == count["n_tokens"] == len(ids)
        assert (
            digest["ids_sha256"]
            == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        )
        assert digest["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert (count["n_bytes"], count["over_limit"]) == (
            len(text.encode()),
            len(ids) > 1024,
        )
