"""Write lines that are too long to fit in a single row.

Spark's text writer ends every row with a newline, so tasks stream these lines directly to the
output files. The executors must be able to open the output URI with PyArrow.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame

from straypoint.plans.folders import resolve_path


def append_long_lines(
    chunks: DataFrame, folder: str, separator: str, closing: str
) -> None:
    """Append files to ``folder`` with one line per distinct ``opening``.

    A line consists of ``opening``, its ``text`` values joined by ``separator`` in ``piece_no``
    order, and ``closing``.

    Spark sorts the chunks on disk, and each task holds one batch at a time. A file is renamed to
    its final name only when complete. That name is the same on every attempt, so task retries are
    idempotent.
    """
    fs, hadoop_path = resolve_path(chunks.sparkSession, folder)
    uri = fs.makeQualified(hadoop_path).toUri().toASCIIString()
    uri, write_id = re.sub("^s3[an]:", "s3:", uri), uuid.uuid4().hex

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return iter(())
        rows = (
            row
            for b in chain([first_batch], batches)
            for row in zip(b["opening"], b["text"])
        )
        (arrow_fs, path), task_context = FileSystem.from_uri(uri), TaskContext.get()
        file_name = f"part-long-{task_context.partitionId():05d}-{write_id}.txt"
        temp_path = f"{path}/_{file_name}.{task_context.taskAttemptId()}"
        with arrow_fs.open_output_stream(temp_path, compression=None) as stream:
            for opening, line_chunks in groupby(rows, itemgetter(0)):
                for chunk_index, (_, text) in enumerate(line_chunks):
                    stream.write(
                        separator.encode() if chunk_index else opening.as_buffer()
                    )
                    stream.write(text.as_buffer())
                stream.write(f"{closing}\n".encode())
        arrow_fs.move(temp_path, f"{path}/{file_name}")
        return iter(())

    sorted_chunks = chunks.repartition("opening").sortWithinPartitions(
        "opening", "piece_no"
    )
    sorted_chunks.mapInArrow(write_partition, "opening string").write.format(
        "noop"
    ).mode("append").save()
