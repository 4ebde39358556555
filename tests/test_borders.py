"""Tests for scoring boundary points by message passing between cells, without a row per edge."""

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import expr, timestamp_seconds

from straypoint.kernels.parcels import (
    MESSAGE_BYTES,
    Address,
    Message,
    serialize_messages,
    deserialize_messages,
)
from straypoint.operators import lof
from straypoint.plans.limits import CONF_PREFIX
from tests import brute_force
from tests.conftest import session_settings
from tests.frames import create_points_df, generate_skewed_positions, values


@pytest.fixture
def no_edges(monkeypatch):
    monkeypatch.setattr(
        lof, "to_edges", lambda *_: pytest.fail("lists became rows of edges")
    )


def test_skewed_cells_receive_remote_queries_in_chunks(
    spark, tiny_limits, no_edges, monkeypatch
):
    monkeypatch.setattr("straypoint.operators.borders.VISITOR_BYTES", 4000)
    positions = generate_skewed_positions()
    scores_df = lof.local_outlier_factor(create_points_df(spark, positions), 70)
    assert_allclose(values(scores_df, "lof"), brute_force.lof(positions, 70))


def test_preserves_extra_columns_and_null_group_key(spark, tiny_limits, no_edges):
    positions = np.random.default_rng(1).normal(size=(121, 2))
    extra_cols = {
        "g": expr("if(id = 120, 'alone', NULL)"),
        "seen at": timestamp_seconds("id"),
        "nested": expr(
            "named_struct('tags', map('a', array(id)), 'price', decimal(id))"
        ),
    }
    points_df = create_points_df(spark, positions).withColumns(extra_cols)
    scores_df = lof.local_outlier_factor(points_df, 10**9, ["g"])
    *null_group_scores, singleton_score = values(scores_df, "lof")
    assert_allclose(null_group_scores, brute_force.lof(positions[:120], 119))
    assert singleton_score is None and scores_df.columns == [
        "id",
        *extra_cols,
        "k_distance",
        "lrd",
        "lof",
    ]
    assert all(
        values(scores_df, name) == values(points_df, name) for name in extra_cols
    )


def test_large_message_round_trips_in_bounded_chunks():
    payload = pa.table({"value": np.random.default_rng(2).random(200_000)})
    header = 3, Address(7, 1), Address(2, 0)
    serialized = pa.concat_tables(
        serialize_messages([Message(*header, payload), Message(*header, payload[:0])])
    )
    assert max(map(len, serialized["content"].to_pylist())) < 1.1 * MESSAGE_BYTES
    messages = list(deserialize_messages(serialized.to_batches()))
    assert {message[:3] for message in messages} == {header}
    assert pa.concat_tables(message.rows for message in messages) == payload
