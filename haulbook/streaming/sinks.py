"""Sinks that write streams to stored tables using ``foreachBatch``."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulbook.maintenance.keyed import KeyedTable
from haulbook.sources.workspace import is_local_mode

BATCH_ID = "batch_id"

# Late rows must never be dropped, so state never expires. It must therefore be kept on disk rather than
# on the heap, and use changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(Protocol):
    """A streaming job that incrementally updates a stored table."""

    def start(self, df: DataFrame, /, interval: str | None = None) -> StreamingQuery:
        """Start consuming the input stream."""

    def read(self) -> DataFrame:
        """Return the result for all rows processed so far."""


@contextmanager
def _temporary_session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_foreach_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch of new or updated rows, resuming from the checkpoint.

    The last batch is replayed after a failure, so ``process_batch`` must be idempotent. With an ``interval`` such
    as ``5 minutes`` the query keeps running; otherwise it stops after processing all available data.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
    )
    spark = df.sparkSession
    settings = dict(STATE_SETTINGS)
    if is_local_mode(spark):
        # Spark's default would open and commit 200 state stores for every batch.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _temporary_session_defaults(spark, settings):
        return writer.foreachBatch(process_batch).start()


def upsert_batch(table: KeyedTable, batch_df: DataFrame, batch_id: int) -> None:
    """Upsert a streaming aggregation's updated rows, versioned by batch id so they supersede earlier batches."""
    table.upsert(batch_df.withColumn(BATCH_ID, F.lit(batch_id).cast("long")))
