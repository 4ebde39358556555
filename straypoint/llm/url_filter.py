"""Allow or block URLs by any number of host and path rules, using only DataFrame functions.

The sort key is the host with its labels reversed, followed by the path: ``com.example.www#/en/``.
All keys prefixed by a rule's key form one interval, and any two intervals are either nested or
disjoint. A single sweep over the sorted interval boundaries and URLs, with a stack of active rules,
therefore joins URLs to rules: the top of the stack is the longest prefix match. Rules also cover
subdomains, so each URL is probed once for each of its parent domains.

The sweep is range-partitioned, and each partition starts from the final state of the preceding
ones. The rules are never broadcast, and a skewed host with most of the URLs or rules is spread
across many partitions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode,
    expr,
    last,
    length,
    lit,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    struct,
    translate,
)

from straypoint.llm.frames import SizedTable, attach
from straypoint.llm.texts import clean_text_column
from straypoint.plans.joins import lookup_join
from straypoint.plans.limits import max_partitions
from straypoint.plans.ordering import Order, in_ranges, with_running_sums
from straypoint.plans.scratch import materialize_with_metrics

VERDICTS = ("allow", "block")
HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# This byte never occurs in valid UTF-8, so it sorts after any suffix appended to a key.
UPPER_BOUND_SENTINEL = "X'FF'"


def filter_urls(
    pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the best-matching ``rule`` and its ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased.
    The path runs from there to ``?`` or ``#``. Both are empty if the URL is null, empty or has no
    ``://``. A rule matches its host and all subdomains if its path is a prefix of the URL's path.
    The longest rule takes precedence, with ties going to the longer host and then to ``block``.
    If no rule matches, ``rule`` is null and the verdict is ``default``. Duplicate rows get the
    same result.

    Args:
        rules: ``host, path, verdict``. A null path matches every path. Rules with no host, or with
            a verdict other than ``allow`` or ``block``, are ignored.
    """
    host, path = (
        regexp_extract(clean_text_column(url), HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    pages = pages.withColumns({"host": _ascii_lower(host), "path": path})
    rules, metrics = materialize_with_metrics(
        _normalize_rules(rules), max_labels=coalesce(F.max("rule.n_labels"), lit(1))
    )
    probes = _build_probe_keys(
        pages.select("host", "path").distinct(), metrics["max_labels"]
    )
    sweep_events = _active_rules_at_boundaries(rules).unionByName(
        probes, allowMissingColumns=True
    )
    best_matches = (
        _forward_fill(sweep_events, ["key", "host"], "top")
        .filter("host IS NOT NULL AND top.rule IS NOT NULL")
        .groupBy("host", "path")
        .agg(F.max("top.rule").alias("rule"))
        .select("host", "path", col("rule.name").alias("rule"), "rule.verdict")
    )
    best_matches = SizedTable.of(
        best_matches, "octet_length(concat(host, path, rule, verdict))"
    )
    joined_df = attach(pages, best_matches, {"host": col("host"), "path": col("path")})
    return joined_df.withColumn("verdict", coalesce("verdict", lit(default)))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_labels() -> Column:
    return reverse(split("host", r"\."))


def _sort_key(labels: Column) -> Column:
    return concat(array_join(labels, "."), lit("#"), "path").cast("binary")


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Return one row per ``key``, with a ``rule`` struct that sorts by ascending precedence."""
    rule = struct(
        length(concat("host", "path")).alias("length"),
        size(_reversed_labels()).alias("n_labels"),
        concat("host", "path").alias("name"),
        "verdict",
    )
    return (
        rules.withColumns(
            {
                "host": _ascii_lower(clean_text_column("host")),
                "path": clean_text_column("path"),
            }
        )
        .filter(col("host").rlike(r"\A[^/?#]+\z") & col("verdict").isin(*VERDICTS))
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(_sort_key(_reversed_labels()).alias("key"), rule.alias("rule"))
    )


def _build_probe_keys(urls: DataFrame, max_labels: int) -> DataFrame:
    """Build a key for each URL's host and each parent domain, up to ``max_labels`` labels deep."""
    return (
        urls.withColumn("labels", F.slice(_reversed_labels(), 1, max_labels))
        .withColumn("n_labels", explode(sequence(lit(1), size("labels"))))
        .select(
            "host",
            "path",
            _sort_key(F.slice("labels", 1, col("n_labels"))).alias("key"),
        )
    )


def _active_rules_at_boundaries(rules: DataFrame) -> DataFrame:
    """Return the ``key`` of each interval boundary and the ``top`` of the rule stack after it.

    An interval's start pushes its rule and its end pops it, so the stack height is a running
    sum. The top is always the rule most recently pushed at the current height.
    """
    stack_events = rules.selectExpr("key", "1 AS step", "rule").unionByName(
        rules.selectExpr(f"concat(key, {UPPER_BOUND_SENTINEL}) AS key", "-1 AS step"),
        allowMissingColumns=True,
    )
    stack_states = with_running_sums(
        stack_events, ["key"], {"height": "step"}
    ).selectExpr(
        "key", "height", "if(step = 1 OR height = 0, struct(rule), NULL) AS top"
    )
    return _forward_fill(stack_states, ["height", "key"], "top").drop("height")


def _forward_fill(df: DataFrame, order_by: Order, value_col: str) -> DataFrame:
    """Fill nulls in ``value_col`` with the last non-null value in the total order ``order_by``."""
    partitioned_df = in_ranges(df, order_by)
    preceding_ranges = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover_df = (
        partitioned_df.groupBy("_range")
        .agg(
            expr(
                f"max_by({value_col}, _serial) FILTER (WHERE {value_col} IS NOT NULL) AS final"
            )
        )
        .select(
            "_range",
            last("final", ignorenulls=True).over(preceding_ranges).alias("inherited"),
        )
    )
    fill_window = Window.partitionBy("_range").orderBy("_serial")
    fill_window = fill_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n_ranges = max_partitions(df.sparkSession)
    return (
        lookup_join(partitioned_df, carryover_df, ["_range"], table_rows=n_ranges)
        .repartitionById(n_ranges, "_range")
        .withColumn(
            value_col,
            coalesce(last(value_col, ignorenulls=True).over(fill_window), "inherited"),
        )
        .drop("_range", "_serial", "inherited")
    )
