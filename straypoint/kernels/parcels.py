"""Serialize small Arrow tables to binary rows, addressed by tile, for Spark to store and shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

MESSAGE_BYTES = 1 << 19
_HEADER_FIELDS = ("kind", "cell", "tile", "from_cell", "from_tile")
MESSAGE_SCHEMA = (
    ", ".join(f"{name} int" for name in _HEADER_FIELDS) + ", content binary"
)


class Address(NamedTuple):
    cell: int
    tile: int


class Message(NamedTuple):
    kind: int
    to: Address
    sender: Address
    rows: pa.Table


def serialize_messages(messages: Iterable[Message]) -> Iterator[pa.Table]:
    """Serialize messages to ``MESSAGE_SCHEMA`` rows, skipping empty ones and splitting large ones."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for kind, recipient, sender, payload in messages:
        header = [
            pa.array([value], pa.int32()) for value in (kind, *recipient, *sender)
        ]
        rows_per_chunk = 1 + len(payload) * MESSAGE_BYTES // max(payload.nbytes, 1)
        for start in range(0, len(payload), rows_per_chunk):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, payload.schema, options=options) as writer:
                writer.write_table(
                    payload.slice(start, rows_per_chunk).combine_chunks()
                )
            content = pa.array([sink.getvalue().to_pybytes()])
            yield pa.table([*header, content], [*_HEADER_FIELDS, "content"])


def deserialize_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[Message]:
    """Yield one message per row written by :func:`serialize_messages`."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        headers = zip(*(batch[name].to_pylist() for name in _HEADER_FIELDS))
        for (kind, *address_fields), content in zip(headers, batch["content"]):
            # Copy the bytes so that a retained message does not keep its whole batch in memory.
            payload = pa.ipc.open_stream(content.as_py(), options=options).read_all()
            yield Message(
                kind,
                Address(*address_fields[:2]),
                Address(*address_fields[2:]),
                payload,
            )
