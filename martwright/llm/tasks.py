"""Utilities for running NumPy and Arrow code on size-limited batches inside Spark tasks."""

import ctypes
import io
import platform
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import martwright
from martwright.sources.files import Folder
from martwright.sources.scratch import new_scratch_path

Batches = Iterable[pa.RecordBatch]

# Intermediate arrays are tens of times larger than the text and should roughly fit the CPU cache.
SLICE_BYTES = 1 << 20
RESULTS_PER_BATCH = 4096
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this package to the Python workers and default to a small Arrow batch size.

    Spark's default 64 MB batch is held off-heap twice: once in the JVM and once in Python.
    """
    _distribute_package_once(spark.sparkContext)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, 4 * SLICE_BYTES)


@cache
def _distribute_package_once(context: SparkContext) -> None:
    package_dir = Path(martwright.__file__).parent
    if not package_dir.is_dir():
        return  # Imported from an archive, which spark-submit has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    folder = Folder(spark, new_scratch_path(spark, "library"))
    folder.publish_bytes("martwright-tasks.zip", buffer.getvalue())
    context.addPyFile(f"{folder.qualified_path()}/martwright-tasks.zip")


def release_memory_after(results: Iterable) -> Iterator:
    """Yield a task's results, then release unused memory to the OS, since workers are reused."""
    yield from results
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `work` with `mapInArrow`, making this package available on the workers first."""
    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(lambda batches: release_memory_after(work(batches)), schema)


def map_to_rows(
    rows: DataFrame, work: Callable[[Batches], Iterator[tuple]], schema: str
) -> DataFrame:
    """Like `map_batches`, but `work` yields one tuple per output row."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_partition(batches: Batches) -> Batches:
        results = work(batches)
        while chunk := list(islice(results, RESULTS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return map_batches(rows, process_partition, schema)


def iter_rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def slice_by_bytes(
    texts: pa.Array, row_bytes: int = 256, limit: int = SLICE_BYTES
) -> Iterator[slice]:
    """Return slices of at most `limit` bytes plus one row. `row_bytes` is the per-row overhead."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + row_bytes
    _, starts = np.unique((np.cumsum(sizes) - sizes) // limit, return_index=True)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def split_batches(
    batches: Batches, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying `slice_by_bytes` to its `text` column."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in slice_by_bytes(batch["text"], limit=limit)
        )


def group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of equal keys, then the end offset. Nulls compare equal."""
    is_boundary = np.zeros(batch.num_rows + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        current_keys = batch[key][:-1]
        next_keys = batch[key][1:]
        key_changed = pc.coalesce(
            pc.not_equal(current_keys, next_keys),
            pc.xor(current_keys.is_null(), next_keys.is_null()),
        )
        is_boundary[1:-1] |= key_changed.to_numpy(zero_copy_only=False)
    return np.flatnonzero(is_boundary)


def rebatch_by_group(batches: Batches, keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no group spans batches. The caller must bound the group size.

    Unlike `applyInArrow`, this delivers many small groups in a single batch.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            combined = pa.concat_batches([*pending, batch])
            last_group_start = int(group_bounds(combined, keys)[-2])
            pending = [combined[last_group_start:]]
            if last_group_start:
                yield combined[:last_group_start]
    yield from pending
