import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from straypoint.llm import jobs, sql
from straypoint.llm.license_rules import RULES, Rule
from straypoint.llm.licenses import scan_licenses
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_text,
    collect_sorted_rows,
)
from tests.llm.definitions import find_rule_matches

# Synthetic license notices used as test data; they do not apply to this file.
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "See the APACHE\nlicense.": ["apache"],
    "Licensed under CC BY-NC-SA 4.0, the photo under CC BY.": ["cc-by", "cc-by-nc-sa"],
    "GNU General Public License v3. All rights reserved.": [
        "all-rights-reserved",
        "gpl-3.0",
    ],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "https://opensource.org/licenses/mit-license": ["mit"],
    "mit license mit license cc cc by by": ["cc-by", "mit"],
    "Subject to the Mozilla Public License.": ["mpl"],
    "the terms of the Mozilla Public License, v. 2.0.": ["mpl-2.0"],
    "License: GPLv2 or later": ["gpl-2.0-or-later"],
    "SPDX-License-Identifier: BSL-1.0 OR OFL-1.1 OR AFL-3.0": [
        "afl-3.0",
        "bsl-1.0",
        "ofl-1.1",
    ],
    "SPDX-License-Identifier: Python-2.0; it runs on Python 2.0": ["psf"],
    "Neither the name of the Grand Society of Turnip Growers nor the names of its\n"
    " * contributors may be used to endorse or promote products": ["bsd-3-clause"],
    "TOUS DROITS RÉSERVÉS": ["all-rights-reserved"],
    "submit license, mit licenses, émit license, acc by": [],
    f"{generate_text(60_000, 1)} MIT License": ["mit"],
}


def test_labels_common_license_notices(spark):
    rows = collect_sorted_rows(
        scan_licenses(create_docs_df(spark, [*NOTICES, *EDGE_CASE_TEXTS]))
    )
    assert [row["licenses"] for row in rows] == [
        *NOTICES.values(),
        *[[]] * len(EDGE_CASE_TEXTS),
    ]
    assert all((0 < row["score"] <= 1) == bool(row["licenses"]) for row in rows)


def test_resolves_overlaps_by_priority_and_containment(spark):
    priorities = {
        "a b c": 1,
        "b": 1,
        "a [b] c": 1,
        "c d": 1,
        "e f g": 1,
        "g": 2,
        "d e": 0,
        "e f": 0,
    }
    rules = [
        Rule(pattern, pattern, "a", pattern, priority, 0.5)
        for pattern, priority in priorities.items()
    ]
    detections = (
        scan_licenses(create_docs_df(spark, ["A, b; c d e f g"]), rules=rules)
        .first()
        .detections
    )
    assert len(detections) == len(rules)
    assert [
        (d.rule, d.start_word, d.end_word) for d in detections if not d.suppressed
    ] == [
        ("a b c", 0, 3),
        ("c d", 2, 4),
        ("e f", 4, 6),
        ("g", 6, 7),
    ]


def test_keyword_prefilter_has_no_false_negatives():
    assert len({rule.name for rule in RULES}) == len(RULES) > 200
    for rule in RULES:

        @settings(max_examples=8, deadline=None, database=None)
        @given(st.from_regex(re.compile(rule.pattern), fullmatch=True))
        def assert_contains_keywords(match):
            assert set(rule.keywords.split()) <= set(match.split(" ")), rule.name

        assert_contains_keywords()


def test_detections_match_brute_force(spark):
    phrases = []
    for rule in RULES:

        @settings(max_examples=2, deadline=None, database=None, derandomize=True)
        @given(st.from_regex(re.compile(rule.pattern), fullmatch=True))
        def collect_phrase(phrase):
            phrases.append(phrase)

        collect_phrase()
    rng = random.Random(0)
    mixed_texts = [
        rng.choice([" ", ",\n"]).join(rng.sample(phrases, 5)).title()
        for _ in range(200)
    ]
    texts = [*phrases, *mixed_texts, *EDGE_CASE_TEXTS, *list(NOTICES)[:-1]]
    expected = [find_rule_matches(text, RULES) for text in texts]
    assert {name for matches in expected for name, *_ in matches} == {
        rule.name for rule in RULES
    }
    assert expected == [
        {
            (d["rule"], d["start_word"], d["end_word"], d["suppressed"])
            for d in row["detections"]
        }
        for row in collect_sorted_rows(scan_licenses(create_docs_df(spark, texts)))
    ]


@pytest.mark.parametrize("is_odd", [True, False])
def test_job_counts_common_license_titles(spark, tmp_path, request, is_odd):
    texts = [*NOTICES, *EDGE_CASE_TEXTS]
    documents = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(documents, tmp_path / "documents.parquet")
    tables_dir = str(tmp_path) if is_odd else request.getfixturevalue("sample_tables")
    report_df = jobs.report_licenses(spark, tables_dir)
    assert_matches_sql(
        report_df.drop("labels", "score"), tables_dir, sql.COMMON_LICENSE_TITLES
    )
    for row in collect_sorted_rows(report_df.filter("n_base > 0")):
        assert set(row["base_labels"].split(",")) <= set(row["labels"].split(","))
