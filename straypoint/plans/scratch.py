"""Materialize intermediate results in the cluster's shared checkpoint directory, which truncates
lineage and protects them from executor loss.

Results are reliable checkpoints by default. Inside a :func:`scratch_scope` they are Parquet
tables instead, which are deleted when the scope exits; loops and streams use this to keep their
disk usage from growing.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from straypoint.plans.folders import resolve_path

_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session can do without it."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = f"file://{tempfile.mkdtemp(prefix='straypoint-')}"
        _remove_on_exit(spark, folder)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path, deleted when the active scratch scope or application ends."""
    return f"{_scope_folder.get() or _application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _application_folder(spark: SparkSession) -> str:
    parent = shared_folder(spark).rstrip("/")
    cache_key = spark.sparkContext.applicationId, parent
    if cache_key not in _application_folders:
        folder = f"{parent}/straypoint-{uuid.uuid4().hex}"
        fs, hadoop_path = resolve_path(spark, folder)
        fs.mkdirs(hadoop_path)
        _remove_on_exit(spark, folder)
        _application_folders[cache_key] = folder
    return _application_folders[cache_key]


def _remove_on_exit(spark: SparkSession, temp_folder: str) -> None:
    fs, hadoop_path = resolve_path(spark, temp_folder)
    fs.deleteOnExit(hadoop_path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results created inside the block when it exits.

    DataFrames computed in the block must not be used after it, so write their results first.
    """
    folder = new_folder(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, hadoop_path = resolve_path(spark, folder)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute and store a DataFrame so it can be reused without recomputation."""
    if _scope_folder.get():
        return store(rows.sparkSession, rows)
    shared_folder(rows.sparkSession)
    # Aliasing assigns new expression IDs, without which a join with the source can fail.
    return rows.toDF(*rows.columns).checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    materialized, metrics = materialize_with_metrics(rows, n_rows=count("*"))
    return materialized, metrics["n_rows"]


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate results."""
    path = new_folder(spark, "table")
    with scratch_scope(spark):
        return store(spark, compute(), path)


def store(spark: SparkSession, rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to a new scratch Parquet table and read it back with ``spark``."""
    path = path or new_folder(spark, "table")
    rows.write.options(**_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
