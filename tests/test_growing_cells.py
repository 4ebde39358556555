"""Tests for incremental score updates when edits are concentrated in one region."""

import datetime

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F
from straypoint.operators.lof import SMOOTHING
from straypoint.plans.limits import CONF_PREFIX
from straypoint.sources.tables import SCHEMAS
from straypoint.streaming.edits import IncrementalScores
from tests import brute_force
from tests.conftest import session_settings
from tests.frames import create_points_df, values

SMALL_CELLS_CONF = {f"{CONF_PREFIX}cell_rows": "32"}


def test_growing_cell_splits_and_reassigned_points_can_be_edited(spark, tmp_path):
    rng = np.random.default_rng(1)
    edit_time = datetime.datetime(2020, 1, 1, tzinfo=datetime.UTC)
    positions = np.vstack([rng.random((100, 2)) * 100, rng.normal(50, 0.1, (400, 2))])
    inserts = [
        (n, n, False, *coords, edit_time)
        for n, coords in enumerate(positions.tolist())
        if n >= 100
    ]
    with session_settings(spark, SMALL_CELLS_CONF):
        IncrementalScores(
            spark, str(tmp_path), create_points_df(spark, positions[:100]), k=3
        )

    job = IncrementalScores(spark, str(tmp_path), create_points_df(spark, []), k=3)
    job.process(spark.createDataFrame(inserts, SCHEMAS["point_edits"]), 0)
    assert (
        job.scores.read().groupBy("cell").count().agg(F.max("count")).first()[0] <= 64
    )
    second_batch = [
        (500, 499, True, None, None, edit_time),
        (501, 200, False, 1.0, 2.0, edit_time),
    ]
    job.process(spark.createDataFrame(second_batch, SCHEMAS["point_edits"]), 1)
    positions[200] = 1, 2
    assert_allclose(
        values(job.report(), "lof", "point_id"),
        brute_force.lof(positions[:499], 3, SMOOTHING),
    )
