"""Utilities for directories and small metadata files on any Hadoop-compatible file system.

As with Spark checkpoints, commits require a file system with atomic renames.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that any node can resolve it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid a Py4J round trip per entry.
    statuses = fs.listStatus(hadoop_path)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    names = (path.rpartition("/")[2] for path in joined_paths.split("\0"))
    return sorted(name for name in names if name and not name.startswith(("_", ".")))


def listing_digest(spark: SparkSession, locations: Sequence[str]) -> str:
    """Hash the paths, sizes and modification times of files without opening them."""
    files_df = spark.read.format("binaryFile").load(
        list(locations), recursiveFileLookup=True
    )
    return content_digest(files_df.drop("content"))


def content_digest(rows: DataFrame) -> str:
    """Return an order-independent digest of a DataFrame's rows."""
    hashes_df = rows.selectExpr(
        "CAST(xxhash64(to_json(struct(*), map('timeZone', 'UTC'))) AS decimal(20)) h"
    )
    return "{} {}".format(*hashes_df.selectExpr("count(*)", "sum(h)").first())


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()


def move_into_place(spark: SparkSession, source: str, target: str) -> None:
    """Rename completed output to ``target``, which must not already exist."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


@contextmanager
def atomic_output(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``target`` if the block succeeds.

    Each attempt uses a unique path, so output from a failed one is never read and can't block a
    retry.
    """
    _, target_path = _get_filesystem_and_path(spark, target)
    staging_path = (
        f"{target_path.getParent().toString() or '.'}/_attempt-{uuid.uuid4().hex}"
    )
    yield staging_path
    move_into_place(spark, staging_path, target)


def resolve_output_dir(spark: SparkSession, chosen: str | None, purpose: str) -> str:
    """Return ``chosen`` if set, otherwise a unique path under the session's shared directory."""
    return chosen or f"{_get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a shared directory for intermediate tables that is deleted on application exit."""
    fs, scratch_dir = _create_dir(spark, purpose)
    fs.deleteOnExit(scratch_dir)
    return scratch_dir.toString()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed only once.

    The result has no lineage, survives executor loss and has accurate size statistics for join
    planning.
    """
    return _write_and_reload(rows, create_scratch_dir(rows.sparkSession, purpose))


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up on exit so long-running streams don't leak files."""
    with temporary_folder(rows.sparkSession, purpose) as temp_dir:
        yield _write_and_reload(rows, temp_dir)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new shared directory and delete it when the block exits."""
    fs, temp_dir = _create_dir(spark, purpose)
    try:
        yield temp_dir.toString()
    finally:
        fs.delete(temp_dir, True)


class PartitionDirTracker:
    """Tracks the partition directories it writes and restricts cleanup to those directories."""

    def __init__(self) -> None:
        self._made: dict[str, tuple[Any, Any]] = {}

    def write_partitioned(self, rows: DataFrame, folder: str, column: str) -> list[str]:
        """Write to a new directory partitioned by ``column`` and return the partition values."""
        spark = rows.sparkSession
        rows.write.partitionBy(column).parquet(folder)
        names = children(spark, folder)
        self._made |= {
            f"{folder}/{name}": _get_filesystem_and_path(spark, f"{folder}/{name}")
            for name in names
        }
        return [name.removeprefix(f"{column}=") for name in names]

    def remove_all_but(self, retained_paths: set[str]) -> None:
        for path in self._made.keys() - retained_paths:
            fs, partition_dir = self._made.pop(path)
            fs.delete(partition_dir, True)


class IterationCheckpointer:
    """Checkpoints the state of each iteration and retains only the latest."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = create_scratch_dir(spark, purpose)
        self._number = 0

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows``, then delete the previous checkpoint, which they may derive from."""
        checkpoint_df = _write_and_reload(rows, f"{self._folder}/{self._number + 1}")
        fs, previous_path = _get_filesystem_and_path(
            self._spark, f"{self._folder}/{self._number}"
        )
        fs.delete(previous_path, True)
        self._number += 1
        return checkpoint_df


def materialize_partitions(
    rows: DataFrame, number: str, path: str | None = None
) -> list[tuple[int, DataFrame]]:
    """Partition rows by the low-cardinality integer column ``number`` in a single pass.

    Returns (value, DataFrame) pairs sorted by value. Existing partitions at ``path`` are reused, so
    the split is stable across restarts.
    """
    spark = rows.sparkSession
    path = path or f"{create_scratch_dir(spark, number)}/rows"
    if not exists(spark, path):
        with atomic_output(spark, path) as staging_path:
            rows.write.partitionBy(number).parquet(staging_path)
    reader = spark.read.schema(rows.drop(number).schema)
    partitions = sorted(
        int(name.removeprefix(f"{number}=")) for name in children(spark, path)
    )
    return [(part, reader.parquet(f"{path}/{number}={part}")) for part in partitions]


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def _create_dir(spark: SparkSession, purpose: str) -> tuple[Any, Any]:
    fs, hadoop_path = _get_filesystem_and_path(
        spark, resolve_output_dir(spark, None, f"scratch-{purpose}")
    )
    fs.mkdirs(hadoop_path)
    return fs, hadoop_path


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_session_dir()


@cache
def _get_local_session_dir() -> str:
    """Return a temp directory as shared storage for local mode, where all tasks run on one host."""
    return f"file:{tempfile.mkdtemp(prefix='estate-audit-')}"


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
