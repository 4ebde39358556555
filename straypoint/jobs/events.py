"""Jobs on a raw event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from straypoint.functions.numbers import SCORE_DECIMALS, is_finite
from straypoint.jobs import sql
from straypoint.operators.lof import DEFAULT_K, SMOOTHING, attach_lof
from straypoint.sources.tables import Tables


def score_event_profiles(
    spark: SparkSession, tables_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Aggregate events into one profile per event type and user, and compute each profile's LOF."""
    keys = ["event_type", "user_id"]
    events = (
        Tables(spark, tables_dir)
        .read("events")
        .dropna(subset=keys)
        .filter(is_finite("value"))
    )
    profiles = (
        events.distinct()
        .groupBy(keys)
        .agg(
            count("*").alias("n_events"),
            avg("value").alias("mean_value"),
            F.max("value").alias("max_value"),
        )
    )
    return attach_lof(profiles, keys, k=k, eps=SMOOTHING, decimals=SCORE_DECIMALS)


_PROFILES = """(
    SELECT 0 AS grp, row_number() OVER (ORDER BY event_type, user_id) AS id, *,
        [n_events, mean_value, max_value] AS features
    FROM (
        SELECT event_type, user_id, count(*) n_events, avg(value) mean_value, max(value) max_value
        FROM (SELECT DISTINCT * FROM events)
        WHERE event_type IS NOT NULL AND user_id IS NOT NULL AND isfinite(value) GROUP BY ALL))"""

SCORE_EVENT_PROFILES_SQL = f"""
SELECT event_type, user_id, n_events, mean_value, max_value, lof
FROM {sql.scores(_PROFILES, 50, SMOOTHING, order="round(dist, 9), neighbor_id")}"""
