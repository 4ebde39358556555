"""Streaming jobs for probes: incoming 2D points in the same space as the reference points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, unix_micros

from straypoint.functions.times import HOUR_MICROS, period_number, utc_date
from straypoint.jobs import sql
from straypoint.jobs.updates import NOVELTY_K
from straypoint.operators.decisions import is_outlier
from straypoint.operators.lof import SMOOTHING
from straypoint.operators.novelty import NoveltyModel
from straypoint.plans.joins import join_within_groups, lookup_join
from straypoint.plans.scratch import materialize, materialize_counted, new_folder
from straypoint.sources.keyed_table import KeyedTable
from straypoint.sources.tables import Tables, plane_points
from straypoint.streaming.job import AppendTable, StreamJob

MAP_CELL_SIDE = 10
BURST_CELL_SIDE = 100
BURST_GAP_MICROS = HOUR_MICROS

_VALID_PROBE_FILTER = "observed_at IS NOT NULL AND abs(x) <= 1e15 AND abs(y) <= 1e15"
_CELL_COLUMNS = ["cell_x", "cell_y"]


def _deduplicate_probes(probes: DataFrame) -> DataFrame:
    """Deduplicate by ID. Duplicates can arrive at any time, so no watermark expires the state."""
    return plane_points(probes, "probe_id").dropDuplicates(["id"])


def _with_cell(probes: DataFrame, cell_side: int) -> DataFrame:
    return probes.selectExpr(
        "*", f"floor(x / {cell_side}) AS cell_x", f"floor(y / {cell_side}) AS cell_y"
    )


class DensityMap(StreamJob):
    """Maintains probe counts per day and grid cell in the ``counts`` table."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = "observed_day date, cell_x bigint, cell_y bigint, n_probes bigint"
        self.counts = KeyedTable(
            spark, f"{output_dir}/counts", schema, ["observed_day", *_CELL_COLUMNS]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            _with_cell(
                _deduplicate_probes(stream.filter(_VALID_PROBE_FILTER)), MAP_CELL_SIDE
            )
            .groupBy(utc_date("observed_at").alias("observed_day"), *_CELL_COLUMNS)
            .agg(count("*").alias("n_probes"))
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.upsert(batch, version=batch_id)


class NoveltyJob(StreamJob):
    """Base class for jobs that process the probes a fitted model flags as novelties."""

    def __init__(self, spark: SparkSession, output_dir: str, model: NoveltyModel):
        super().__init__(spark, output_dir)
        model.expect_small_batches()
        self._model = model

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _deduplicate_probes(stream)

    def novelties(self, batch: DataFrame) -> DataFrame:
        return self._model.score(batch).filter(is_outlier())


class ProbeAlerts(NoveltyJob):
    """Appends each novelty to the ``alerts`` table."""

    def __init__(self, spark: SparkSession, output_dir: str, model: NoveltyModel):
        super().__init__(spark, output_dir, model)
        schema = "probe_id bigint, observed_at timestamp, nearest_id bigint, lof double"
        self.alerts = AppendTable(spark, f"{output_dir}/alerts", schema)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.alerts.append(
            self.novelties(batch).withColumnRenamed("id", "probe_id"), batch_id
        )


class AlertBursts(NoveltyJob):
    """Sessionizes novelty alerts per grid cell into ``bursts``, with a maximum gap of one hour.

    Alerts can arrive arbitrarily late, and a late alert may merge two existing bursts.
    """

    def __init__(self, spark: SparkSession, output_dir: str, model: NoveltyModel):
        super().__init__(spark, output_dir, model)
        schema = (
            "cell_x bigint, cell_y bigint, first_at timestamp, last_at timestamp,"
            " n_alerts bigint, max_lof double"
        )
        self.bursts = KeyedTable(
            spark, f"{output_dir}/bursts", schema, [*_CELL_COLUMNS, "first_at"]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        novelties = _with_cell(
            self.novelties(batch.filter(_VALID_PROBE_FILTER)), BURST_CELL_SIDE
        )
        alerts = novelties.selectExpr(
            *_CELL_COLUMNS,
            "observed_at first_at",
            "observed_at last_at",
            "1L n_alerts",
            "lof max_lof",
        )
        # Alerts in one period always share a burst, so pre-aggregate to keep even hot cells small.
        new_bursts, n_new_bursts = materialize_counted(
            _aggregate_bursts(alerts, period_number("first_at", BURST_GAP_MICROS))
        )
        existing_bursts = self.bursts.read(before=batch_id)
        affected_bursts = materialize(
            lookup_join(
                existing_bursts,
                new_bursts.select(_CELL_COLUMNS).distinct(),
                _CELL_COLUMNS,
                table_rows=n_new_bursts,
            )
        )
        merged_bursts = materialize(
            _sessionize_bursts(affected_bursts.unionByName(new_bursts))
        )
        obsolete_bursts = join_within_groups(
            affected_bursts, merged_bursts, self.bursts.key, how="left_anti"
        )
        self.bursts.upsert(merged_bursts, deleted=obsolete_bursts, version=batch_id)


def _aggregate_bursts(bursts: DataFrame, group_id: Column) -> DataFrame:
    return (
        bursts.withColumn("number", group_id)
        .groupBy(*_CELL_COLUMNS, "number")
        .agg(
            expr("min(first_at) AS first_at"),
            expr("max(last_at) AS last_at"),
            expr("sum(n_alerts) AS n_alerts"),
            expr("max(max_lof) AS max_lof"),
        )
        .drop("number")
    )


def _sessionize_bursts(bursts: DataFrame) -> DataFrame:
    cell_window = Window.partitionBy(*_CELL_COLUMNS).orderBy("first_at", "last_at")
    max_previous_end = F.max("last_at").over(
        cell_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_burst_start = (
        unix_micros("first_at") - unix_micros(max_previous_end) > BURST_GAP_MICROS
    )
    flagged_bursts = bursts.withColumn("starts_anew", is_burst_start)
    return _aggregate_bursts(flagged_bursts, count_if("starts_anew").over(cell_window))


def _backfill(job: StreamJob, tables: Tables) -> None:
    job.backfill(tables.read("probes"), arrival=col("probe_id"))


def stream_density_grid(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally count incoming probes per day and grid cell."""
    job = DensityMap(spark, output_dir or new_folder(spark, "output"))
    _backfill(job, Tables(spark, tables_dir))
    return job.counts.read()


def stream_probe_alerts(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    k: int = NOVELTY_K,
) -> DataFrame:
    """Score incoming probes against the reference points and emit one alert per novelty."""
    tables = Tables(spark, tables_dir)
    model = NoveltyModel.fit(tables.points(), k)
    job = ProbeAlerts(spark, output_dir or new_folder(spark, "output"), model)
    _backfill(job, tables)
    return job.alerts.read()


def stream_alert_bursts(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    k: int = NOVELTY_K,
) -> DataFrame:
    """Sessionize novelty alerts into bursts by grid cell and event time."""
    tables = Tables(spark, tables_dir)
    model = NoveltyModel.fit(tables.points(), k)
    job = AlertBursts(spark, output_dir or new_folder(spark, "output"), model)
    _backfill(job, tables)
    return job.bursts.read()


_ALERTS_SQL = f"""(
    FROM {sql.novelty_scores(sql.PROBES, sql.POINTS, 20, SMOOTHING)} WHERE round(lof, 9) > 1.5)"""

STREAM_DENSITY_GRID_SQL = f"""
SELECT {sql.utc_date("observed_at")} AS observed_day, floor(x / 10)::BIGINT AS cell_x,
    floor(y / 10)::BIGINT AS cell_y, count(*) AS n_probes
FROM {sql.PROBES} WHERE {_VALID_PROBE_FILTER} GROUP BY ALL"""

STREAM_PROBE_ALERTS_SQL = (
    f"SELECT id AS probe_id, observed_at, nearest_id, lof FROM {_ALERTS_SQL}"
)

STREAM_ALERT_BURSTS_SQL = f"""
WITH marked AS (
    SELECT *, epoch_us(observed_at) - epoch_us(lag(observed_at) OVER in_time) > 3600e6 AS is_start
    FROM (SELECT *, floor(x / 100)::BIGINT AS cell_x, floor(y / 100)::BIGINT AS cell_y
          FROM {_ALERTS_SQL} WHERE {_VALID_PROBE_FILTER})
    WINDOW in_time AS (PARTITION BY cell_x, cell_y ORDER BY observed_at)),
numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY cell_x, cell_y ORDER BY observed_at) n
    FROM marked)
SELECT cell_x, cell_y, min(observed_at) AS first_at, max(observed_at) AS last_at,
    count(*) AS n_alerts, max(lof) AS max_lof
FROM numbered GROUP BY cell_x, cell_y, n"""
