"""Helpers for operators that process Arrow batches in Python workers."""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from haulbook.sources.workspace import is_local_mode

LIBRARY_ROOT = str(Path(__file__).resolve().parents[2])
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# The JVM and Python each hold several copies of a text batch, so Spark's default uses hundreds of MB per task.
BATCH_BYTES = 4 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, and make this library importable on workers.

    In local mode, workers import from this checkout. On a cluster, distribute the library with ``--py-files``.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    environment = spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if is_local_mode(spark) and LIBRARY_ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*paths, LIBRARY_ROOT])
        )


def release_memory() -> None:
    """Release unused Arrow memory to the OS so reused workers don't retain their peak usage in later stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def batch_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Batch consecutive items, yielding once a batch reaches or exceeds ``target_size``. The last may be smaller."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def iter_texts(texts: pa.Array) -> Iterator[str]:
    """Lazily decode an Arrow string array, converting nulls to empty strings."""
    return (text.as_py() or "" for text in texts)


def to_numpy_views(list_array: pa.ListArray) -> list[np.ndarray]:
    """Return a NumPy view of each list in an Arrow list array."""
    values = list_array.values.to_numpy()
    offsets = list_array.offsets.to_numpy().tolist()
    return [values[start:end] for start, end in zip(offsets, offsets[1:])]
