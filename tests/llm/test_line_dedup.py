import os
import random

import pytest

from straypoint.llm.frames import SizedTable
from straypoint.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_text,
    collect_sorted_rows,
)


def within_one_edit(a, b):
    prefix_len = len(os.path.commonprefix([a, b]))
    return any(
        a[prefix_len + i :] == b[prefix_len + j :] for i, j in ((1, 1), (0, 1), (1, 0))
    )


def brute_force_line_dedup(texts, min_fuzzy_chars):
    seen, deduped_texts = [], []
    for text in texts:
        kept_lines = []
        for line in (text or "").split("\n"):
            if not line.encode().strip():
                kept_lines.append(line)
                continue
            fuzzy_candidates = [
                prev for prev in seen if min(len(prev), len(line)) >= min_fuzzy_chars
            ]
            if line not in seen and not any(
                within_one_edit(prev, line) for prev in fuzzy_candidates
            ):
                kept_lines.append(line)
            seen.append(line)
        deduped_texts.append(text and "\n".join(kept_lines))
    return deduped_texts


def generate_mutated_corpus():
    """Generate documents from lines of varied lengths, repeatedly edited with 1- to 4-byte characters."""
    rng, alphabet = random.Random(0), "ab é語😀"
    lines = [
        "".join(rng.choices(alphabet, k=n)) for n in [*range(1, 70), 143, 144, 145, 400]
    ]
    for _ in range(900):
        line = rng.choice(lines)
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            pos = rng.choice([0, len(line), len(line) // 2, rng.randint(0, len(line))])
            line = (
                line[:pos]
                + rng.choice(["", *alphabet])
                + line[pos + rng.randint(0, 1) :]
            )
        lines.append(line)
    lines += ["a line that a third of all rows hold"] * 450
    rng.shuffle(lines)
    return [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[pos : pos + 7]) for pos in range(0, len(lines), 7)),
    ]


@pytest.mark.parametrize("min_fuzzy_chars", [1, 20])
def test_matches_brute_force(spark, min_fuzzy_chars, request):
    if min_fuzzy_chars == 1:
        request.getfixturevalue("tiny_limits")
    texts = generate_mutated_corpus()
    deduped_df = remove_repeated_lines(
        create_docs_df(spark, texts), min_fuzzy_chars=min_fuzzy_chars
    )
    assert [
        row["text"] for row in collect_sorted_rows(deduped_df)
    ] == brute_force_line_dedup(texts, min_fuzzy_chars)


def test_handles_large_documents_and_null_or_duplicate_keys(spark):
    long_line = generate_text(30_000, 1)
    texts = [
        long_line,
        long_line[:777] + long_line[778:],
        "#" + long_line + "#",
        "again\n" * 50_000,
    ]
    docs_df = create_docs_df(
        spark, [*texts, "x\nx", "x\nx", "y", "y"], [0, 1, 2, 3, 4, 4, 5, None]
    )
    rows = collect_sorted_rows(remove_repeated_lines(docs_df))
    assert [row["text"] for row in rows] == [
        long_line,
        "",
        texts[2],
        "again\n",
        "x",
        "x",
        "",
        "y",
    ]
    assert [len(row["removed_lines"]) for row in rows] == [0, 1, 0, 49_999, 1, 1, 1, 0]


def test_removes_only_exact_duplicates_when_fuzzy_matching_is_disabled(spark):
    line = "the first of two long lines"
    texts = [line, f"{line}!\n{line}"]
    rows = collect_sorted_rows(
        remove_repeated_lines(create_docs_df(spark, texts), min_fuzzy_chars=None)
    )
    assert [row["removed_lines"] for row in rows] == [[], [1]]


def test_broadcast_size_estimate_includes_key_length(spark, monkeypatch):
    widths, original_join = [], SizedTable.joined_to

    def join_spy(table, *args, **kwargs):
        widths.extend([table.width] * ("earliest" in table.rows.columns))
        return original_join(table, *args, **kwargs)

    monkeypatch.setattr(SizedTable, "joined_to", join_spy)
    docs_df = create_docs_df(spark, ["same", "same"]).selectExpr(
        "repeat(doc_id, 4000) AS doc_id", "text"
    )
    deduped_df = remove_repeated_lines(docs_df, min_fuzzy_chars=None)
    assert [row["text"] for row in collect_sorted_rows(deduped_df)] == ["same", ""]
    assert 8 * min(widths) > 4000
