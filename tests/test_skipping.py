"""Tests for data-skipping filters built from value lists of any size."""

import numpy as np
import pytest

from straypoint.plans.scratch import store
from straypoint.plans.skipping import MAX_IN_LIST_VALUES, among, build_skipping_filter
from tests.frames import values

N_ROWS = 400_000
CLUSTERED_IDS = [
    n
    for start in (10, 150_000, 390_000)
    for n in range(start, start + MAX_IN_LIST_VALUES // 2)
]


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    table_path = str(tmp_path_factory.mktemp("sorted") / "table")
    spark.range(N_ROWS).write.option("parquet.page.row.count.limit", 1000).parquet(
        table_path
    )
    return spark.read.parquet(table_path)


def create_ids_df(spark, ids):
    return store(spark, spark.createDataFrame([(n,) for n in ids], "id bigint"))


def build_id_filters(spark, ids):
    return among("id", ids), build_skipping_filter(
        create_ids_df(spark, [*ids, None]), "id"
    )


@pytest.mark.parametrize(
    "numbers", [[], [7, 300_000], CLUSTERED_IDS], ids=["none", "few", "stretches"]
)
def test_scan_skips_most_non_matching_rows(spark, table, numbers):
    for predicate in build_id_filters(spark, numbers):
        filtered_df = table.filter(predicate)
        assert sorted(row.id for row in filtered_df.collect()) == numbers
        scans = filtered_df._jdf.queryExecution().executedPlan().collectLeaves()
        assert (
            scans.head().metrics().apply("numOutputRows").value() <= len(numbers) + 8000
        )


def test_filters_keep_all_scattered_ids_above_in_list_limit(spark):
    ids = (
        np.random.default_rng(0)
        .integers(-(2**62), 2**62, 2 * MAX_IN_LIST_VALUES)
        .tolist()
    )
    ids = sorted([*ids, -(2**63), 2**63 - 1])
    ids_df = create_ids_df(spark, [*ids, 2**62 + 2**61])
    for predicate in build_id_filters(spark, ids):
        assert values(ids_df.filter(predicate).selectExpr("id AS n", "id"), "n") == ids
