"""Size scan tasks by row count rather than bytes, and keep post-shuffle tasks similarly small.

Spark assigns up to 128 MB of Parquet to a task. A freight row takes 10 to 30 bytes on disk but several hundred in the
sort or hash table of a map-side aggregate, so such a task would need gigabytes of memory. Two session settings apply:

``spark.haulbook.scan.rowsPerTask``
    Approximate maximum number of input rows per task. A task still reads whole row groups, and at least
    ``spark.sql.files.openCostInBytes``.
``spark.haulbook.shuffle.bytesPerTask``
    Target size when coalescing shuffle partitions into one task. This is the compressed size; a task that sorts,
    joins and aggregates the data needs over ten times as much memory.
"""

import math
from threading import Lock

from pyspark.sql import DataFrame

from haulbook.sources.sizes import input_bytes, get_numeric_setting, stored_bytes

ROWS_PER_TASK = ("spark.haulbook.scan.rowsPerTask", "500000")
SHUFFLE_BYTES_PER_TASK = ("spark.haulbook.shuffle.bytesPerTask", "16m")
MIN_SPLIT_BYTES = ("spark.sql.files.openCostInBytes", "4m")
MAX_SPLIT_BYTES = ("spark.sql.files.maxPartitionBytes", "128m")
UNKNOWN_SIZE_BYTES = ("spark.sql.defaultSizeInBytes", str(2**63 - 1))
ADVISORY_PARTITION_BYTES = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
SHUFFLE_PARTITIONS = ("spark.sql.shuffle.partitions", "200")
SCAN_TASKS_SETTING = "spark.sql.files.minPartitionNum"
SHUFFLE_TASKS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Guards updates to session settings, since a job opens its tables concurrently.
_SETTING_LOCK = Lock()


def limit_rows_per_task(df: DataFrame) -> None:
    """Increase the session's minimum number of scan partitions if this scan needs more.

    Spark has no per-read option for this and only splits files at execution time, so the setting is not restored.
    """
    if input_bytes(df) <= _get_scan_task_count(df) * get_numeric_setting(
        df, MIN_SPLIT_BYTES
    ):
        return
    required_tasks = math.ceil(df.count() / get_numeric_setting(df, ROWS_PER_TASK))
    with _SETTING_LOCK:
        if required_tasks > _get_scan_task_count(df):
            df.sparkSession.conf.set(SCAN_TASKS_SETTING, required_tasks)


def limit_shuffled_rows_per_task(df: DataFrame) -> None:
    """Configure at least one shuffle partition per scan task of ``df``, and coalesce only small partitions.

    With a fixed partition count, partition size would grow with the table. An aggregate with a map-side combine takes
    its partition count only from the session, so the settings are not restored. They require adaptive execution.
    This is a no-op for streams, small tables and tables of unknown size.
    """
    if df.isStreaming:
        return
    size = stored_bytes(df)
    conf = df.sparkSession.conf
    task_bytes = get_numeric_setting(df, SHUFFLE_BYTES_PER_TASK)
    if not task_bytes < size < get_numeric_setting(df, UNKNOWN_SIZE_BYTES):
        return
    required_tasks = max(
        _get_scan_task_count(df),
        math.ceil(size / get_numeric_setting(df, MAX_SPLIT_BYTES)),
    )
    with _SETTING_LOCK:
        default_tasks = get_numeric_setting(df, SHUFFLE_PARTITIONS)
        if max(required_tasks, default_tasks) > get_numeric_setting(
            df, (SHUFFLE_TASKS_SETTING, str(default_tasks))
        ):
            conf.set(SHUFFLE_TASKS_SETTING, max(required_tasks, default_tasks))
        if task_bytes < get_numeric_setting(df, ADVISORY_PARTITION_BYTES):
            conf.set(ADVISORY_PARTITION_BYTES[0], task_bytes)


def _get_scan_task_count(df: DataFrame) -> int:
    return get_numeric_setting(
        df, (SCAN_TASKS_SETTING, str(df.sparkSession.sparkContext.defaultParallelism))
    )
