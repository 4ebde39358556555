from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import desc, expr

from straypoint.plans import ordering
from straypoint.plans.joins import find_hot_keys, lookup_join
from straypoint.plans.scratch import (
    materialize,
    materialize_result,
    scratch_scope,
    shared_folder,
)
from straypoint.plans.tiles import meet_in_tiles
from tests.frames import values


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with one hot key and a null group."""
    return spark.range(900).selectExpr(
        "id", "if(id < 800, 0, id) key", "nullif(id % 2, 0) grp"
    )


def test_small_table_is_broadcast(skewed, capsys):
    assert "BroadcastHashJoin" in get_query_plan(
        lookup_join(skewed, skewed.select("id"), ["id"]), capsys
    )


def test_large_table_is_not_broadcast_and_hot_key_is_salted(
    skewed, tiny_limits, capsys
):
    lookup_table = skewed.groupBy("grp", "key").count().filter("key < 850")
    joined = lookup_join(skewed, lookup_table, ["key"], ["grp"], "left")
    assert "Broadcast" not in get_query_plan(joined, capsys)
    assert values(joined, "count") == [400] * 800 + [1] * 50 + [None] * 50
    rows = joined.selectExpr("*", "spark_partition_id() AS task").collect()
    assert len({row.task for row in rows if row.key == 0 and row.grp is None}) > 1


def test_tiles_are_bounded_and_cover_each_same_cell_pair_exactly_once(spark):
    df = spark.range(330).selectExpr("id", "int(id >= 300) AS cell")
    tiles = meet_in_tiles(df, df, [], max_queries=50, max_points=100).agg(
        expr("collect_list(id) FILTER (WHERE is_query)"),
        expr("collect_list(id) FILTER (WHERE NOT is_query)"),
    )
    tile_members = [row[-2:] for row in tiles.collect()]
    pairs = [
        (query, point)
        for queries, points in tile_members
        for query in queries
        for point in points
    ]
    assert len(pairs) == len(set(pairs)) == 300**2 + 30**2
    assert all(
        len(queries) < 75 and len(points) < 150 for queries, points in tile_members
    )


def test_positions_and_running_sums_continue_across_range_partitions(
    skewed, tiny_limits
):
    numbered = ordering.with_position(skewed, [desc("id")], ["grp"])
    assert values(numbered, "position") == [(899 - n) // 2 for n in range(900)]
    running_sums = ordering.with_running_sums(skewed, ["id"], {"so_far": "key"})
    assert values(running_sums, "so_far") == np.cumsum(values(skewed, "key")).tolist()


def test_quantiles_match_numpy(skewed, tiny_limits):
    df = skewed.selectExpr("grp", "double(key) AS key")
    quantiles = dict(ordering.exact_quantile(df, "key", 0.95, ["grp"]).collect())
    keys = np.array(values(skewed, "key"))
    expected = {None: np.quantile(keys[::2], 0.95), 1: np.quantile(keys[1::2], 0.95)}
    assert quantiles == pytest.approx(expected)


@pytest.mark.parametrize("share", [0.0, 0.3, 0.4999, 0.9, 1.0])
def test_exact_quantile_counts_ties_and_sorts_only_candidate_range(
    spark, monkeypatch, share
):
    original_in_ranges = ordering.in_ranges
    sorted_row_counts = []

    def spy_in_ranges(rows, order):
        sorted_row_counts.append(rows.count())
        return original_in_ranges(rows, order)

    monkeypatch.setattr(ordering, "in_ranges", spy_in_ranges)
    scores = spark.range(20_000).selectExpr("if(id % 2 = 0, 1d, sqrt(id)) AS score")
    expected = np.quantile(
        [1.0 if n % 2 == 0 else n**0.5 for n in range(20_000)], share
    )
    assert ordering.exact_quantile(scores, "score", share).first()[0] == pytest.approx(
        expected
    )
    assert sorted_row_counts[0] < 700


def test_every_hot_key_is_salted(spark, tiny_limits):
    hot_keys = find_hot_keys(
        spark.range(90_000).selectExpr("id % 1500 AS key"), ["key"]
    )
    assert sum(map(len, hot_keys.values())) == 1500


def test_overlapping_blocks_include_preceding_rows(spark):
    blocks = ordering.split_into_overlapping_blocks(
        spark.range(9), ["id"], [], overlap=2, block_rows=4
    )
    context_rows = sorted(
        (row.block, row.id) for row in blocks.filter("is_context").collect()
    )
    assert context_rows == [(1, 2), (1, 3), (2, 6), (2, 7)]
    assert values(blocks.filter("NOT is_context"), "block") == [
        n // 4 for n in range(9)
    ]


def test_top_rows_applies_limit_before_shuffle(skewed, capsys):
    assert "3, Partial" in get_query_plan(
        ordering.top_rows(skewed, 3, ["id"], "rank", ["key"]), capsys
    )
    assert "TakeOrdered" in get_query_plan(
        ordering.top_rows(skewed, 3, ["key"], "rank"), capsys
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_input_paths(df):
        return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]

    retained_df = materialize_result(spark, lambda: materialize(spark.range(3)))
    with scratch_scope(spark):
        scratch_paths = get_input_paths(materialize(spark.range(3)))
        assert scratch_paths and all(
            path.is_relative_to(shared_folder(spark)) for path in scratch_paths
        )
    assert not any(path.exists() for path in scratch_paths)
    assert retained_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
