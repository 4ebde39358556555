"""Detect licence statements in text using prioritized regex rules."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_max, array_sort, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from straypoint.llm.license_rules import RULES, Rule
from straypoint.llm.texts import (
    PUNCTUATION_FOLDING,
    Words,
    tokenize_bytes,
    clean_text_column,
    with_computed_columns,
)

DETECTIONS_SCHEMA = (
    "array<struct<rule: string, label: string, start_word: bigint, end_word: bigint,"
    " priority: int, confidence: double, suppressed: boolean>>"
)


class Match(NamedTuple):
    """A match on words ``[start, end)``; ``order`` is the rule's index in priority order."""

    order: int
    start: int
    end: int


def scan_licenses(
    docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add ``n_words``, ``detections``, ``licenses`` and ``score`` columns without a shuffle.

    The full text is tokenized into runs of digits, lowercased ASCII letters and non-ASCII
    characters. ``detections`` lists all matches by position, with zero-based, end-exclusive word
    offsets. A match is ``suppressed`` if it overlaps a retained match of higher priority, or is
    contained in one of equal priority. For identical spans, ties go to the earlier rule.
    ``licenses`` holds the sorted, distinct labels of the retained matches, and ``score`` is their
    maximum confidence.

    Null and empty texts yield zero words, empty arrays and a score of 0. Duplicate rows get
    identical results.
    """
    scanner = LicenseScanner(rules)
    detections_type = to_arrow_type(DataType.fromDDL(DETECTIONS_SCHEMA))

    def scan_batch(texts: pa.Array) -> tuple:
        words = tokenize_bytes(texts, PUNCTUATION_FOLDING)
        return np.diff(words.offsets), pa.array(scanner.scan(words), detections_type)

    schema = f"n_words bigint, detections {DETECTIONS_SCHEMA}"
    retained = F.filter("detections", lambda detection: ~detection.suppressed)
    return with_computed_columns(
        docs, clean_text_column(text), scan_batch, schema
    ).withColumns(
        {
            "licenses": array_sort(array_distinct(retained.label)),
            "score": coalesce(array_max(retained.confidence), lit(0.0)),
        }
    )


class LicenseScanner:
    """Rule matcher with a prefilter: a regex runs only on texts containing all of its keywords."""

    def __init__(self, rules: Iterable[Rule]):
        self.rules = sorted(rules, key=lambda rule: -rule.priority)
        self.patterns = [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in self.rules
        ]
        keywords = sorted(
            {word for rule in self.rules for word in rule.keywords.split()}
        )
        keyword_tokens = tokenize_bytes(
            pa.array(keywords, pa.string()), PUNCTUATION_FOLDING
        )
        self.needs = np.zeros((len(self.rules), len(keywords)), bool)
        for keyword_mask, rule in zip(self.needs, self.rules):
            keyword_mask[
                [bisect_left(keywords, word) for word in rule.keywords.split()]
            ] = True
        if (np.diff(keyword_tokens.offsets) != 1).any() or not self.needs.any(
            axis=1
        ).all():
            raise ValueError("every rule needs keywords, and each must be one word")
        self.keywords = pd.Index(keyword_tokens.hashes())
        self.n_needed = self.needs.sum(axis=1)

    def scan(self, words: Words) -> list[list[tuple]]:
        """Return the detections for each text in the batch."""
        keyword_ids = self.keywords.get_indexer(words.hashes())
        results = []
        for start, end in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
            doc_keyword_ids = keyword_ids[start:end]
            present_ids = list(set(doc_keyword_ids[doc_keyword_ids >= 0].tolist()))
            candidate_rules = np.flatnonzero(
                self.needs[:, present_ids].sum(axis=1) == self.n_needed
            )
            results.append(
                self._detections(words, start, end, candidate_rules)
                if len(candidate_rules)
                else []
            )
        return results

    def _detections(
        self, words: Words, start: int, end: int, candidate_rules: np.ndarray
    ) -> list[tuple]:
        word_starts = words.starts[start:end]
        word_ends = words.ends[start:end]
        normalized_text = b" %b " % b" ".join(
            words.data[word_starts[0] : word_ends[-1]].tobytes().split()
        )
        space_offsets = np.append(0, np.cumsum(word_ends - word_starts + 1))
        matches = [
            Match(rule_index, *np.searchsorted(space_offsets, match.span()).tolist())
            for rule_index in candidate_rules.tolist()
            for match in self.patterns[rule_index].finditer(normalized_text)
        ]
        retained = self._survivors(matches, end - start)
        detections = []
        for match in sorted(matches, key=lambda match: (match.start, match.order)):
            rule = self.rules[match.order]
            span = (match.start, match.end)
            rule_scores = (rule.priority, rule.confidence)
            detections.append(
                (rule.name, rule.label, *span, *rule_scores, match not in retained)
            )
        return detections

    def _survivors(self, matches: list[Match], n_words: int) -> set[Match]:
        """Return unsuppressed matches, sweeping left to right within each priority, highest first."""
        retained = set()
        covered_mask = np.zeros(n_words, bool)
        by_priority: dict[int, list[Match]] = {}
        for match in sorted(
            matches, key=lambda match: (match.start, -match.end, match.order)
        ):
            by_priority.setdefault(self.rules[match.order].priority, []).append(match)
        for priority in sorted(by_priority, reverse=True):
            selected, max_end = [], 0
            for match in by_priority[priority]:
                if (
                    match.end > max_end
                    and not covered_mask[match.start : match.end].any()
                ):
                    selected.append(match)
                    max_end = match.end
            for match in selected:
                covered_mask[match.start : match.end] = True
            retained.update(selected)
        return retained
