"""Shuffle per-word records in compressed packets, costing a few bytes each instead of a full row."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod

from straypoint.llm.arrays import run_offsets
from straypoint.plans.limits import max_partitions

PACKET_SCHEMA = "bucket bigint, n_records int, data binary"
# Maximum number of buckets one batch of records is partitioned into, to keep packets large.
MAX_FAN_OUT = 512


@dataclass(frozen=True)
class BucketShuffler:
    """Groups records by ``bucket``, shuffling them as compressed packets in binary rows.

    Up to ``fan_out`` buckets need a single shuffle. More need one shuffle (*hop*) per digit of the
    bucket ID in base ``fan_out``. ``combine`` runs before every hop to pre-aggregate hot keys.

    Attributes:
        record: structured dtype with the fields ``bucket`` and ``is_settled``. Settled records
            need no further grouping and stay in their current bucket.
        combine: map-side combiner. Its result must not depend on record order, or a retried task
            would route records to different buckets.
    """

    record: np.dtype
    combine: Callable[[np.ndarray], np.ndarray]
    fan_out: int
    n_hops: int

    @classmethod
    def at_least(
        cls, count: int, record: np.dtype, combine: Callable
    ) -> BucketShuffler:
        n_hops = max(math.ceil(math.log(count, MAX_FAN_OUT)), 1)
        return cls(record, combine, math.ceil(count ** (1 / n_hops)), n_hops)

    def records(self, hashes: np.ndarray, **fields) -> np.ndarray:
        """Create records, assigning buckets from the upper 32 bits of their ``hashes``."""
        records = np.zeros(len(hashes), self.record)
        records["bucket"] = (hashes >> np.uint64(32)) * np.uint64(
            len(self)
        ) >> np.uint64(32)
        for name, values in fields.items():
            records[name] = values
        return records

    def pack(self, records: np.ndarray, batch_id: int, hop: int = 0) -> pa.Table:
        """Serialize records to ``PACKET_SCHEMA`` rows. ``batch_id`` should differ between batches."""
        records = self.combine(records)
        stride = self.fan_out**hop
        source_bucket = batch_id % len(self)
        source_digit = source_bucket // stride % self.fan_out
        digits = records["bucket"] // stride % self.fan_out
        digits[records["is_settled"]] = source_digit
        order = np.argsort(digits.astype(np.uint16), kind="stable")
        digits, offsets = digits[order].astype(np.int64), run_offsets(digits[order])
        # Transpose records into byte planes, where IDs and positions compress to almost nothing.
        record_bytes = (
            records.take(order).view(np.uint8).reshape(len(order), self.record.itemsize)
        )
        planes = (
            record_bytes[start:end].T.tobytes()
            for start, end in zip(offsets, offsets[1:])
        )
        data = [pa.compress(packet, "zstd", asbytes=True) for packet in planes]
        return pa.table(
            {
                "bucket": source_bucket
                + (digits[offsets[:-1]] - source_digit) * stride,
                "n_records": np.diff(offsets).astype(np.int32),
                "data": pa.array(data, pa.binary()),
            }
        )

    def apply(
        self,
        packets: DataFrame,
        reduce_fn: Callable[[np.ndarray, int], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Shuffle the packets and call ``reduce_fn`` with each bucket's records and ID."""
        for hop in range(1, self.n_hops):
            packets = self._per_bucket(
                packets,
                lambda records, bucket, hop=hop: self.pack(records, bucket, hop),
                PACKET_SCHEMA,
            )
        return self._per_bucket(packets, reduce_fn, schema)

    def __len__(self) -> int:
        return self.fan_out**self.n_hops

    def _per_bucket(
        self, packets: DataFrame, bucket_fn: Callable, schema: str
    ) -> DataFrame:
        def process_bucket(group: pa.Table) -> pa.Table:
            width = self.record.itemsize
            sizes = group["n_records"].to_pylist()
            record_bytes = np.empty((sum(sizes), width), np.uint8)
            offset = 0
            for size, data in zip(sizes, group["data"]):
                planes = np.frombuffer(
                    pa.decompress(data.as_buffer(), size * width, "zstd"), "u1"
                )
                record_bytes[offset : offset + size] = planes.reshape(width, -1).T
                offset += size
            return bucket_fn(
                record_bytes.view(self.record)[:, 0], group["bucket"][0].as_py()
            )

        n_tasks = min(len(self), max_partitions(packets.sparkSession))
        with_task_id = packets.withColumn("task", pmod("bucket", n_tasks).cast("int"))
        grouped = with_task_id.repartitionById(n_tasks, "task").groupBy(
            "task", "bucket"
        )
        return grouped.applyInArrow(process_bucket, schema)
