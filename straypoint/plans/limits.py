"""Size limits for plan selection. They affect speed and memory use, never exact results."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

CONF_PREFIX = "spark.straypoint."
MIN_TASK_ROWS = 64


@dataclass(frozen=True)
class Limits:
    """Size limits, each of which the session setting ``spark.straypoint.<field>`` can override.

    Attributes:
        cell_rows: target number of points that one task searches at a time.
        task_values: maximum number of coordinates and neighbour entries a task holds at a time.
        tree_bytes: memory budget for the broadcast cell map.
        broadcast_bytes: maximum size of a table that a lookup join broadcasts.
        hot_key_rows: row count at which a join key is salted.
        list_entries: maximum length of a reverse list built in a single row when writing a file.
        ring_rows: maximum number of points near widespread changes that an update tracks by id.
    """

    cell_rows: int = 1 << 17
    task_values: int = 1 << 25
    tree_bytes: int = 256 << 20
    broadcast_bytes: int = 32 << 20
    hot_key_rows: int = 200_000
    list_entries: int = 1 << 16
    ring_rows: int = 1 << 15

    @classmethod
    def of(cls, spark: SparkSession) -> Limits:
        settings = {
            f.name: spark.conf.get(CONF_PREFIX + f.name, None) for f in fields(cls)
        }
        return cls(
            **{
                name: int(value)
                for name, value in settings.items()
                if value is not None
            }
        )

    def task_rows(self, dims: int, k: int) -> int:
        """Return how many points, including their neighbour lists, fit in one task."""
        return max(self.task_values // (dims + 2 * k), MIN_TASK_ROWS)


def core_count(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def default_partitions(spark: SparkSession) -> int:
    return max(shuffle_partitions(spark), core_count(spark))


def max_partitions(spark: SparkSession) -> int:
    """Return the maximum partition count for shuffles sized by this library."""
    return max(default_partitions(spark), 4 * core_count(spark))


def partitions_for(spark: SparkSession, n_rows: int, rows_per_task: int) -> int:
    """Return a partition count for CPU-bound work, which Spark would underestimate from bytes."""
    return max(core_count(spark), min(n_rows // rows_per_task, max_partitions(spark)))
