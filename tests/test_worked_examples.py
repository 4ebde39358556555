"""Test jobs against small input tables with hand-calculated expected results."""

import datetime
from math import nan

import pytest

from straypoint.jobs import verdicts
from straypoint.sources.tables import SCHEMAS

# With k=2 neighbours, these positions have outlier scores of 11/12, 6/5, 11/12, 11/6 and 9/2.
LINE_POSITIONS = [0.0, 1.0, 3.0, 7.0, 20.0]
DAYS = [datetime.datetime(2020, 1, day, 12, tzinfo=datetime.UTC) for day in (1, 2, 9)]


@pytest.fixture
def tables(spark, tmp_path):
    def write(**rows_by_table):
        for table_name, rows in rows_by_table.items():
            spark.createDataFrame(rows, SCHEMAS[table_name]).write.parquet(
                f"{tmp_path}/{table_name}.parquet"
            )
        return str(tmp_path)

    return write


def write_single_feed_tables(tables, vectors):
    rows = [
        (vector_id, 1, DAYS[0], DAYS[0], vector)
        for vector_id, vector in enumerate(vectors)
    ]
    return tables(feeds=[(1, "feed", 2, None, None)], feed_vectors=rows)


def assert_rows(result_df, expected):
    assert sorted(result_df.collect()) == [pytest.approx(row) for row in expected]


def test_evaluates_scores_and_tunes_parameters_against_reviews(spark, tables):
    # The three points score 11/12, 6/5 and 11/12, and the last is held out.
    data_dir = tables(
        points=[(1, 0.0, 0.0), (2, 1.0, 0.0), (5, 3.0, 0.0)],
        point_reviews=[
            (0, 1, True),
            (1, 1, False),
            (2, 2, True),
            (3, 5, True),
            (4, 5, None),
        ],
    )
    metrics_df = verdicts.evaluate_against_reviews(spark, data_dir)
    assert_rows(metrics_df, [(k, 3, (1 + 1 / 2) / 2, None, 0) for k in (3, 5, 20, 50)])
    tuning_df = verdicts.tune_k_and_threshold(spark, data_dir)
    assert_rows(tuning_df, [(k, 6 / 5, 1, 0, k == 5) for k in (5, 20, 50)])


def test_label_propagation_runs_for_ten_iterations(spark, tables):
    # Each iteration updates the score of both unlabelled points from v to (1 + 0 + v) / 3.
    points = [(point_id, x, 0.0) for point_id, x in enumerate(LINE_POSITIONS[:4])]
    data_dir = tables(points=points, point_reviews=[(0, 0, True), (1, 1, False)])
    propagated_score = (1 - 3**-10) / 2
    expected = [
        (0, True, 1),
        (1, True, 0),
        (2, False, propagated_score),
        (3, False, propagated_score),
    ]
    assert_rows(verdicts.spread_review_labels(spark, data_dir), expected)
