import itertools
import random
import re

import pytest

from straypoint.llm import jobs, sql
from straypoint.llm.url_filter import filter_urls
from tests.comparing import assert_matches_sql
from tests.llm.corpus import collect_sorted_rows

RULE_SCHEMA = "host string, path string, verdict string"
# All URLs are synthetic test data.
EDGE_CASE_URLS = [
    None,
    "",
    "a.b/x",
    "://",
    "x://A.B",
    "x://a.b?next=/x",
    "x://a.b#/x",
    "x://a.b:80/x",
    "x://.a.b./x",
    "x://É.b/x\ny",
    "x://a.b/x/y://b/z",
    "x://a.b/x\U0010ffff\U0010ffff",
    "x://" + "a." * 5000 + "b/" + "x" * 100_000,
]


def brute_force_url_filter(url, rules):
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(None, "allow"))[-2:]


@pytest.mark.parametrize("many_ranges", [False, True])
def test_matches_brute_force(spark, many_ranges, request):
    if many_ranges:
        request.getfixturevalue("tiny_limits")
    rng = random.Random(0)
    hosts = [
        ".".join(c)
        for n in (1, 2, 3)
        for c in itertools.product(["a", "b", "a-b"], repeat=n)
    ]
    paths = ["", "/", "/x", "/x/", "/x/y", "/xy", "/é", "/x/y/z"]
    rules = [
        tuple(map(rng.choice, (hosts, paths, ["allow", "block"]))) for _ in range(90)
    ]
    urls = [*EDGE_CASE_URLS, *(f"x://{host}{path}" for host in hosts for path in paths)]
    urls += [f"x://a.b/x/{n % 100}" for n in range(200)]
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("a", "/", None),
        ("b", "/", "maybe"),
    ]
    raw_rules = [
        (host.upper(), path or None, verdict) for host, path, verdict in rules
    ] + invalid_rules
    pages_df = spark.createDataFrame(enumerate(urls), "page_id int, url string")
    rows = collect_sorted_rows(
        filter_urls(pages_df, spark.createDataFrame(raw_rules, RULE_SCHEMA)), "page_id"
    )
    assert [tuple(row.values())[2:] for row in rows] == [
        brute_force_url_filter(url, rules) for url in urls
    ]


def test_uses_default_verdict_when_rules_are_empty(spark):
    pages_df = spark.createDataFrame([("x://a.b/",)], "url string")
    row = filter_urls(
        pages_df, spark.createDataFrame([], RULE_SCHEMA), default="block"
    ).first()
    assert (row.rule, row.verdict) == (None, "block")


def test_job_on_sample_pages(spark, sample_tables):
    assert_matches_sql(
        jobs.judge_page_urls(spark, sample_tables), sample_tables, sql.PAGE_VERDICTS
    )
