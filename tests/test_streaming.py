import datetime

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, expr, unix_micros
from straypoint.operators.novelty import NoveltyModel
from straypoint.operators.sequences import trailing_neighbors, with_step_distance
from straypoint.sources.tables import SCHEMAS, Feeds, Tables
from straypoint.streaming import edits, probes
from straypoint.streaming.scores import update_top_scores
from tests.comparing import assert_matches_sql
from tests.frames import create_points_df, values
from tests.odd_tables import START
from tests.test_files import write_files


def hours_after_start(hours):
    return START + datetime.timedelta(hours=hours)


def create_single_feed(spark, dims):
    return Feeds(
        spark.createDataFrame([(1, "feed", dims, None, None)], SCHEMAS["feeds"])
    )


def backfill_with_restart(job_factory, df, arrival_order):
    """Fail a backfill after the last batch is written but before Spark commits it, then restart."""
    job = job_factory()
    original_process = job.process

    def process_and_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped by the test")

    job.process = process_and_fail
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job.backfill(df, arrival_order, n_batches=2)
    job = job_factory()
    job.backfill(df, arrival_order, n_batches=2)
    return job


def backfill_vectors_with_restart(
    spark, job_class, tables_dir, job_dir, arrival_expr="unix_micros(received_at)"
):
    tables = Tables(spark, tables_dir)
    vectors_df = tables.read("feed_vectors")
    feeds = tables.feeds()
    return backfill_with_restart(
        lambda: job_class(spark, str(job_dir), feeds), vectors_df, expr(arrival_expr)
    )


def test_alerts_are_correct_after_restart(spark, odd_tables, tmp_path):
    tables = Tables(spark, odd_tables)
    model = NoveltyModel.fit(tables.points(), 20)
    job = backfill_with_restart(
        lambda: probes.ProbeAlerts(spark, str(tmp_path), model),
        tables.read("probes"),
        col("probe_id"),
    )
    assert_matches_sql(job.alerts.read(), odd_tables, probes.STREAM_PROBE_ALERTS_SQL)


def test_counts_are_correct_after_restart_with_late_duplicates(
    spark, odd_tables, tmp_path
):
    probes_df = Tables(spark, odd_tables).read("probes")
    early_df = probes_df.filter("probe_id % 2 = 0").selectExpr("*", "0 AS turn")
    late_df = probes_df.selectExpr("*", "1 AS turn")
    job = backfill_with_restart(
        lambda: probes.DensityMap(spark, str(tmp_path)),
        early_df.union(late_df),
        col("turn"),
    )
    assert_matches_sql(job.counts.read(), odd_tables, probes.STREAM_DENSITY_GRID_SQL)


def test_scores_are_correct_after_restart_with_edits_in_reverse_order(
    spark, odd_tables, tmp_path
):
    tables = Tables(spark, odd_tables)
    job = backfill_with_restart(
        lambda: edits.IncrementalScores(spark, str(tmp_path), tables.points()),
        tables.read("point_edits"),
        -unix_micros("edited_at"),
    )
    assert_matches_sql(job.report(), odd_tables, edits.STREAM_INCREMENTAL_LOF_SQL)


def test_late_alert_merges_two_bursts_exactly_once(spark, tmp_path):
    model = NoveltyModel.fit(create_points_df(spark, [(0, 0), (0, 1), (1, 0)]), 2)
    alerts = [
        (n, -50.0, 150.0, hours_after_start(hours))
        for n, hours in enumerate([0, 2, 2.5, 1, 3.501, 0])
    ]
    job = backfill_with_restart(
        lambda: probes.AlertBursts(spark, str(tmp_path), model),
        spark.createDataFrame(alerts, SCHEMAS["probes"]),
        col("probe_id"),
    )
    assert values(job.bursts.read(before=1), "n_alerts", "first_at") == [1, 2]
    assert values(job.bursts.read(), "n_alerts", "first_at") == [5, 1]
    assert values(job.bursts.read(), "last_at", "first_at") == [
        hours_after_start(2.5),
        hours_after_start(3.501),
    ]


def process_position_batches(spark, job, positions, id_ranges):
    """Process one micro-batch per [start, end) ID range and return all LOF scores."""
    rows = [
        (n, 1, hours_after_start(0), hours_after_start(0), position.tolist())
        for n, position in enumerate(positions)
    ]
    for batch_id, (start, end) in enumerate(id_ranges):
        job.process(
            spark.createDataFrame(rows[start:end], SCHEMAS["feed_vectors"]), batch_id
        )
    return np.array(values(job.scores.read(), "lof", "vector_id"), float)


def test_top_scores_update_as_new_files_arrive(spark, tmp_path):
    def ingest_files(files):
        runs_dir = write_files(tmp_path / "runs", files)
        return sorted(
            update_top_scores(spark, runs_dir, f"{tmp_path}/job", n=2).collect()
        )

    initial_scores = ingest_files({"run_name=a/0": ["1,5", "(2,4)", "3,3", "4,NaN"]})
    assert initial_scores == [("a", 1, 5, 1), ("a", 2, 4, 2)]
    updated_scores = ingest_files(
        {"run_name=a/1": ["1,0", "3,Infinity"], "run_name=b/0": ["7,1"]}
    )
    assert updated_scores == [("a", 1, 5, 2), ("a", 3, np.inf, 1), ("b", 7, 1, 1)]


def test_step_and_trailing_distances_span_block_boundaries(spark):
    positions = np.random.default_rng(0).integers(0, 1000, 9000)
    points_df = create_points_df(spark, positions)
    step_distances = values(with_step_distance(points_df, ["id"], []), "dist")
    assert step_distances == [None, *abs(np.diff(positions))]
    k_distances = values(
        trailing_neighbors(points_df, ["id"], [], history=100, k=5), "k_distance"
    )
    window_distances = (
        abs(positions[max(0, n - 100) : n] - positions[n]) for n in range(5, 9000)
    )
    assert k_distances == [None] * 5 + [
        np.sort(distances)[4] for distances in window_distances
    ]
