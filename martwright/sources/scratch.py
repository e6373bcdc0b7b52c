"""Scratch storage in the shared folder configured by `spark.checkpoint.dir`.

Intermediate results are written there so that they survive executor loss. Only DataFrames
persisted with `held` are stored on executors, and Spark recomputes their lost partitions.
"""

import tempfile
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession

from martwright.sources.files import Folder

CACHE_COMPRESSION_SETTING = "spark.sql.inMemoryColumnarStorage.compressed"
MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Each open Parquet file has its own buffers, so limit how many a task writes at once.
PARTITIONS_PER_PASS = 16

# Guard temporary config changes, since jobs that share a session also share its config.
_SETTINGS_LOCK = threading.Lock()
_SPLIT_LOCK = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="martwright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and truncate its lineage, for results that are read repeatedly."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, prefix: str = "stored") -> DataFrame:
    """Materialize `rows` as Parquet and read it back. The files remain after the call."""
    path = new_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage `rows` as temporary Parquet files that are deleted on exit.

    Unlike a cache or a checkpoint, files give the planner accurate size statistics. A join with a
    small staged side is therefore planned as a broadcast join, so the large side is not shuffled.
    """
    spark = rows.sparkSession
    with Folder(spark, get_checkpoint_dir(spark)).temporary_subfolder(
        "staged"
    ) as staging_dir:
        rows.write.parquet(f"{staging_dir}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{staging_dir}/rows")


@contextmanager
def staged_by(
    rows: DataFrame, column: str, values: Sequence[Column]
) -> Iterator[DataFrame]:
    """Stage the rows whose `column` is in `values`, partitioned by that column.

    `values` must not be empty. The partition column comes last in the result, and filters on it
    benefit from partition pruning.
    """
    spark = rows.sparkSession
    with Folder(spark, get_checkpoint_dir(spark)).temporary_subfolder(
        "staged"
    ) as staging_dir:
        for start in range(0, len(values), PARTITIONS_PER_PASS):
            in_current_pass = rows[column].isin(
                *values[start : start + PARTITIONS_PER_PASS]
            )
            _append_unsorted(rows.filter(in_current_pass), column, staging_dir)
        yield spark.read.schema(rows.schema).parquet(staging_dir)


def _append_unsorted(rows: DataFrame, column: str, path: str) -> None:
    """Append `rows` as partitioned Parquet, using concurrent writers to avoid a sort.

    Spark sorts a task's rows by partition unless the task stays below the concurrent writer limit.
    """
    conf = rows.sparkSession.conf
    with _SPLIT_LOCK:
        previous_value = conf.get(MAX_FILE_WRITERS_SETTING)
        conf.set(MAX_FILE_WRITERS_SETTING, PARTITIONS_PER_PASS + 1)
        try:
            rows.write.partitionBy(column).parquet(path, mode="append")
        finally:
            conf.set(MAX_FILE_WRITERS_SETTING, previous_value)


@contextmanager
def held(rows: DataFrame) -> Iterator[None]:
    """Lazily persist `rows` to executor disk and unpersist it on exit.

    Partitioning is preserved and the data need not fit in memory. Let the first action finish
    before starting another. A DataFrame that is already cached is left unchanged.
    """
    if rows.storageLevel != StorageLevel.NONE:
        yield
        return
    _persist_uncompressed(rows)
    try:
        yield
    finally:
        rows.unpersist()


def _persist_uncompressed(rows: DataFrame) -> None:
    """Persist `rows` to disk without compression.

    For data that is read only a few times, compression costs more CPU than caching saves.
    """
    conf = rows.sparkSession.conf
    with _SETTINGS_LOCK:
        previous_value = conf.get(CACHE_COMPRESSION_SETTING)
        conf.set(CACHE_COMPRESSION_SETTING, "false")
        try:
            rows.persist(StorageLevel.DISK_ONLY)
        finally:
            conf.set(CACHE_COMPRESSION_SETTING, previous_value)
