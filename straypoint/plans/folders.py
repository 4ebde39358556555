"""Directory operations on any Hadoop-compatible file system that Spark can read."""

from __future__ import annotations

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{directory}/_SUCCESS")


def mark_complete(spark: SparkSession, directory: str) -> None:
    file_system, marker_path = resolve_path(spark, f"{directory}/_SUCCESS")
    file_system.create(marker_path).close()


def fingerprint(spark: SparkSession, directory: str) -> str:
    """Hash the paths, sizes and modification times of all files in a directory, recursively."""
    files = spark.read.load(directory, "binaryFile", recursiveFileLookup=True)
    hash_sql = "hex(nvl(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    return files.selectExpr(hash_sql).first()[0]


def write_run_marker(spark: SparkSession, directory: str, run_id: str) -> None:
    """Record which run wrote a completed directory; an overwrite removes the marker."""
    file_system, marker_path = resolve_path(spark, f"{directory}/_RUN_{run_id}")
    file_system.create(marker_path).close()


def has_run_marker(spark: SparkSession, directory: str, run_id: str) -> bool:
    return is_complete(spark, directory) and exists(spark, f"{directory}/_RUN_{run_id}")
