"""Streaming monitors for the change feed, whose rows can be late, out of order or duplicated.

None of them uses a watermark. All their aggregates are insensitive to ordering and duplicates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulbook.config import DEFAULT_CONFIG, ReportConfig
from haulbook.functions.measures import unit_sum
from haulbook.functions.text import is_in_allowed_values
from haulbook.layout import CHARGE_KEY
from haulbook.maintenance.keyed import KeyedTable
from haulbook.operators.feed import drop_soft_deleted, is_deleted
from haulbook.operators.groups import latest_per_key
from haulbook.streaming.sinks import BATCH_ID, start_foreach_batch, upsert_batch

LATE_AFTER_HOURS = 24


class LatestChangeStream:
    """Maintains the latest state of every changed charge, including deleted charges.

    The upsert keeps the row with the highest change id, so the streaming query itself is stateless.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._latest = KeyedTable(spark, f"{location}/latest", CHARGE_KEY, "change_id")
        self._checkpoint = f"{location}/checkpoint"

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start consuming the change feed."""
        changes_df = feed.withColumn("deleted", is_deleted()).select(
            *CHARGE_KEY,
            "change_id",
            "deleted",
            "carrier_code",
            "rated_cost_usd",
            "accrual_cost_usd",
        )

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            self._latest.upsert(latest_per_key(batch_df, CHARGE_KEY, "change_id"))

        return start_foreach_batch(
            changes_df, process_batch, self._checkpoint, interval
        )

    def read(self) -> DataFrame:
        """Return the row with the highest change id so far for each charge."""
        return self._latest.read()


class AccrualLatencyStream:
    """Tracks the time to accrual for charges that were seen without one."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._sightings = KeyedTable(
            spark, f"{location}/sightings", CHARGE_KEY, BATCH_ID
        )
        self._checkpoint = f"{location}/checkpoint"

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start consuming the change feed. Accrued charges are tracked too, as an unaccrued change may arrive later."""
        accrual_times_df = (
            drop_soft_deleted(feed)
            .groupBy(*CHARGE_KEY)
            .agg(
                F.expr("min(changed_at) AS first_seen_at"),
                F.expr(
                    "min(changed_at) FILTER (WHERE accrual_cost_usd IS NOT NULL) AS accrued_at"
                ),
                F.expr("bool_or(accrual_cost_usd IS NULL) AS was_open"),
            )
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            upsert_batch(
                self._sightings, batch_df.filter("was_open").drop("was_open"), batch_id
            )

        return start_foreach_batch(
            accrual_times_df, process_batch, self._checkpoint, interval
        )

    def read(self) -> DataFrame:
        """Return one row per charge that ever lacked an accrual, with latency in whole seconds (null if pending)."""
        latency = F.expr("CAST(accrued_at - first_seen_at AS BIGINT)")
        return self._sightings.read().drop(BATCH_ID).withColumn("wait_seconds", latency)


class FeedQualityStream:
    """Maintains daily counts of changes that violate the report's assumptions, deduplicated by change id.

    Seen ids are stored in bitmaps, 64 ids per state row. Unlike streaming deduplication, this combines duplicates
    on the map side, so a change that is delivered millions of times does not cause task skew.
    """

    def __init__(
        self, spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
    ) -> None:
        self._blocks = KeyedTable(
            spark, f"{location}/seen", ("change_day", "id_block"), BATCH_ID
        )
        self._checkpoint = f"{location}/checkpoint"
        self._config = config

    def _counters(self) -> dict[str, Column]:
        is_active = ~is_deleted()
        return {
            "changes": F.lit(True),
            "deletes": is_deleted(),
            "unknown_leg": is_active
            & ~is_in_allowed_values(F.col("leg_type"), self._config.legs.codes),
            "other_charge": is_active
            & ~is_in_allowed_values(F.col("charge_name"), [self._config.base_charge]),
            "no_accrual": is_active & F.isnull("accrual_cost_usd"),
            "late_changes": F.expr(
                f"loaded_at > changed_at + INTERVAL {LATE_AFTER_HOURS} HOURS"
            ),
        }

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start consuming the change feed."""
        id_bit = F.expr("shiftleft(1L, CAST(change_id & 63 AS INT))")
        block_counts_df = feed.groupBy(
            F.expr("CAST(changed_at AS DATE) AS change_day"),
            F.expr("shiftright(change_id, 6) AS id_block"),
        ).agg(
            *(
                F.bit_count(F.bit_or(F.when(cond, id_bit))).alias(name)
                for name, cond in self._counters().items()
            )
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            upsert_batch(self._blocks, batch_df, batch_id)

        return start_foreach_batch(
            block_counts_df, process_batch, self._checkpoint, interval
        )

    def read(self) -> DataFrame:
        """Return one row of counts for each day that has changes."""
        return (
            self._blocks.read()
            .groupBy("change_day")
            .agg(*map(unit_sum, self._counters()))
        )
