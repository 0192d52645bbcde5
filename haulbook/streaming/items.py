"""Streaming updates to delivery items and the freight report. An item's charges can arrive months apart."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from haulbook.config import DEFAULT_CONFIG, ReportConfig
from haulbook.layout import ITEM_KEY
from haulbook.maintenance.keyed import KeyedTable
from haulbook.maintenance.report import StoredReport
from haulbook.operators.enrich import Lookups
from haulbook.operators.pivot import delivery_items
from haulbook.streaming.sinks import BATCH_ID, start_foreach_batch, upsert_batch


class DeliveryItemStream:
    """Runs the batch pivot as a streaming aggregation. Each micro-batch upserts only the items it changed."""

    def __init__(
        self, spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
    ) -> None:
        self._items = KeyedTable(spark, f"{location}/items", ITEM_KEY, BATCH_ID)
        self._checkpoint = f"{location}/checkpoint"
        self._config = config

    def start(
        self,
        charges: DataFrame,
        interval: str | None = None,
        after_batch: Callable[[KeyedTable], None] | None = None,
    ) -> StreamingQuery:
        """Start consuming the charge stream. ``after_batch`` is called with the item table after each upsert."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            upsert_batch(self._items, batch_df, batch_id)
            if after_batch:
                after_batch(self._items)

        return start_foreach_batch(
            delivery_items(charges, self._config),
            process_batch,
            self._checkpoint,
            interval,
        )

    def read(self) -> DataFrame:
        """Return the delivery items for all charges processed so far."""
        return self._items.read().drop(BATCH_ID)


class FreightReportStream:
    """Maintains a stored report from streamed items. A changed item's full contribution moves to its new report rows.

    The hierarchy is resolved once, and each micro-batch cleans up its own scratch space.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        lookups: Lookups,
        proxies: DataFrame,
        config: ReportConfig = DEFAULT_CONFIG,
    ) -> None:
        self._items = DeliveryItemStream(spark, location, config)
        self._report = StoredReport(
            spark, f"{location}/report", lookups.fixed_for_totals(), proxies, config
        )

    def start(self, charges: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start consuming the charge stream, updating the report after each micro-batch."""
        return self._items.start(charges, interval, after_batch=self._report.follow)

    def read(self) -> DataFrame:
        """Return the freight report for all charges processed so far."""
        return self._report.read()
