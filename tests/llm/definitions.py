"""Naive reference implementations of the text and hashing operators."""

from __future__ import annotations

import hashlib
import re
from itertools import groupby


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_duplicate_word_indices(texts, ids, window_size: int) -> list[set[int]]:
    """Return each text's word indices covered by a window that also occurs under a smaller ID."""
    tokenized_texts = [split_words(text) for text in texts]
    windows = [
        [tuple(words[i : i + window_size]) for i in range(len(words) - window_size + 1)]
        for words in tokenized_texts
    ]
    min_id_by_window = {}
    for doc_id, doc_windows in zip(ids, windows):
        for window in doc_windows:
            min_id_by_window[window] = min(min_id_by_window.get(window, doc_id), doc_id)
    return [
        {
            i + offset
            for i, window in enumerate(doc_windows)
            if min_id_by_window[window] < doc_id
            for offset in range(window_size)
        }
        for doc_id, doc_windows in zip(ids, windows)
    ]


def find_periodic_runs(
    words, min_repeats: int = 4, min_words: int = 6
) -> list[tuple[int, int, int]]:
    """Return ``(start, length, period)`` for each run, checking every period and position."""
    periods = {}
    for period in range(len(words) // min_repeats, 0, -1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            size = len(list(group))
            if is_match and size + period >= max(min_words, min_repeats * period):
                periods[start, size + period] = period
            start += size
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def collapsed(words, runs) -> list[str]:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_indices]


def find_rule_matches(text: str | None, rules) -> set[tuple[str, int, int, bool]]:
    """Return ``(rule, start, end, suppressed)`` for each match, without keyword prefiltering."""
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    line = b" " + b" ".join(words) + b" "
    matches = [
        (
            -rule.priority,
            line.count(b" ", 0, m.start()),
            -line.count(b" ", 0, m.end()),
            rule_index,
        )
        for rule_index, rule in enumerate(rules)
        for m in re.finditer(f" (?:{rule.pattern})(?= )".encode(), line)
    ]
    accepted_matches, detections = [], set()
    for rank, start, negated_end, rule_index in sorted(matches):
        end = -negated_end
        is_suppressed = any(
            a < end and start < b if accepted_rank < rank else a <= start and end <= b
            for accepted_rank, a, b in accepted_matches
        )
        accepted_matches += [] if is_suppressed else [(rank, start, end)]
        detections.add((rules[rule_index].name, start, end, is_suppressed))
    return detections


def compute_leaf_hash(values) -> str:
    return sha256(
        "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def build_merkle_tree(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each leaf's proof as ``(left, right)`` siblings per level."""
    proofs, height = [[] for _ in digests], 0
    while len(digests) > 1:
        for leaf_index, proof in enumerate(proofs):
            ancestor_index = leaf_index >> height
            sibling = "".join(digests[ancestor_index ^ 1 : (ancestor_index ^ 1) + 1])
            proof.append((sibling, "") if ancestor_index % 2 else ("", sibling))
        digests = [
            sha256("".join(digests[i : i + 2])) for i in range(0, len(digests), 2)
        ]
        height += 1
    return digests[0], proofs


def build_sharded_proofs(leaves) -> tuple[str, dict[str, tuple[str, list]]]:
    """Return the root and each digest's shard root and proof from ``(shard, key, digest)`` rows."""
    sorted_leaves = sorted(
        leaves, key=lambda leaf: [(value is not None, value) for value in leaf]
    )
    shards = [
        [leaf[2] for leaf in shard_leaves]
        for _, shard_leaves in groupby(sorted_leaves, lambda leaf: leaf[0])
    ]
    trees = [build_merkle_tree(digests) for digests in shards]
    root, shard_proofs = build_merkle_tree([shard_root for shard_root, _ in trees])
    proofs = {}
    for digests, (shard_root, leaf_proofs), shard_proof in zip(
        shards, trees, shard_proofs
    ):
        for digest, leaf_proof in zip(digests, leaf_proofs):
            proofs.setdefault(digest, (shard_root, leaf_proof + shard_proof))
    return root, proofs


def folded(digest: str, proof) -> str:
    for left_sibling, right_sibling in proof:
        digest = sha256(left_sibling + digest + right_sibling)
    return digest
