import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from straypoint.llm.arrays import sizes_to_offsets
from straypoint.llm.jobs import report_periodic_runs
from straypoint.llm.periodic_runs import collapse_runs, find_runs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_text,
    collect_sorted_rows,
)
from tests.llm.definitions import collapsed, find_periodic_runs, sha256, split_words

# Recursively repeat sequences over a three-symbol alphabet so that runs nest and overlap.
PERIODIC_SEQUENCES = st.recursive(
    st.lists(st.integers(0, 2), max_size=4),
    lambda children: st.builds(
        lambda a, n, b: (a * n + b)[:300], children, st.integers(1, 6), children
    ),
    max_leaves=8,
)


@settings(deadline=None, max_examples=500)
@given(st.lists(PERIODIC_SEQUENCES, max_size=4), st.integers(3, 5), st.integers(0, 8))
def test_find_runs_matches_brute_force(sequences, min_repeats, min_length):
    offsets = sizes_to_offsets([len(sequence) for sequence in sequences])
    symbols = np.array(
        [symbol for sequence in sequences for symbol in sequence], np.int32
    )
    assert find_runs(symbols, offsets, min_repeats, min_length).T.tolist() == [
        [offset + start, period, offset + start + length]
        for offset, sequence in zip(offsets, sequences)
        for start, length, period in find_periodic_runs(
            sequence, min_repeats, min_length
        )
    ]


def test_collapse_runs_matches_reference(spark):
    line = f"{'la ' * 7}{generate_text(5, 1)}\n"
    texts = [
        *EDGE_CASE_TEXTS,
        line * 4,
        line * 4,
        line * 3 + "la",
        "a " * 5,
        "a " * 6,
        "a A " * 4,
    ]
    texts += [
        f"{generate_text(n, n)} {(generate_text(n, 99) + ' ') * 4}{generate_text(n // 2, 99)}"
        for n in range(1, 70)
    ]
    for text, row in zip(
        texts,
        collect_sorted_rows(collapse_runs(create_docs_df(spark, texts))),
        strict=True,
    ):
        words = split_words(text)
        assert row["n_words"] == len(words)
        assert [tuple(run.values()) for run in row["runs"]] == find_periodic_runs(words)
        assert split_words(row["collapsed_text"]) == collapsed(
            words, find_periodic_runs(words)
        )


def test_preserves_whitespace_in_long_texts(spark):
    page = generate_text(40_000, 2) + "\n\n"
    rows = collect_sorted_rows(
        collapse_runs(create_docs_df(spark, [f" top\t{page * 5}end", "no\n" * 300_000]))
    )
    assert [[tuple(run.values()) for run in row["runs"]] for row in rows] == [
        [(1, 200_000, 40_000)],
        [(0, 300_000, 1)],
    ]
    assert [row["collapsed_text"] for row in rows] == [f" top\t{page}end", "no\n"]


def test_report_selects_first_run_with_most_repeats(spark):
    text = "a b c " * 4 + "a " + "d e " * 6 + "f " * 6
    tied_row, null_text_row = collect_sorted_rows(
        report_periodic_runs(create_docs_df(spark, [text, None]))
    )
    digests = sha256("0,13,3\n13,12,2\n25,6,1\n"), sha256("a b c d e f")
    assert list(tied_row.values()) == [0, 3, 13, 12, 2, 6000, *digests]
    assert list(null_text_row.values()) == [
        1,
        0,
        None,
        None,
        None,
        None,
        sha256(""),
        sha256(""),
    ]


def test_rejects_min_repeats_below_three(spark):
    with pytest.raises(ValueError, match="min_repeats"):
        collapse_runs(create_docs_df(spark, []), min_repeats=2)
