"""Run Python functions on the executors over Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

import runledger
from runledger.sources import files
from runledger.sources.scratch import shared_folder

BATCH_BYTES = 1024 * 1024
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` over batches of about ``BATCH_BYTES``, so task memory does not grow with the input.

    Several copies of Spark's own batches are held off-heap. Unless their size is already configured, it is
    also set to ``BATCH_BYTES`` for the rest of the session. This does not affect results.
    """
    spark = df.sparkSession
    _distribute_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)

    def run_task(batches: Batches) -> Batches:
        yield from func(_split_oversized_batches(batches))
        # Python workers are reused, so release this task's buffers before the worker goes idle.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run_task, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch using :func:`map_partitions`."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive offsets. The last offset must equal ``len(values)``."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from ``data``, split at ``offsets``. Offsets count elements, not bytes."""
    byte_offsets = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def _split_oversized_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > 1.5 * BATCH_BYTES:
            midpoint = batch.num_rows // 2
            yield from _split_oversized_batches(
                [batch.slice(0, midpoint), batch.slice(midpoint)]
            )
        elif batch.num_rows:
            yield batch


def _distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per SparkContext, so it does not need to be installed on them."""
    package_dir = Path(runledger.__file__).parent
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{files.create_temp_dir(spark, shared_folder(spark))}/{package_dir.name}-sources.zip"
    files.create_file_atomically(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(files.get_qualified_uri(spark, path))
    _contexts_with_library.add(spark.sparkContext)
