"""Jobs that replay a stored table as a stream until all available data is processed.

Each job returns the resulting output table. Rerunning with the same ``output`` resumes from the last checkpoint.
If ``output`` is omitted, the table and checkpoint are written to a scratch directory.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from haulbook.config import DEFAULT_CONFIG, ReportConfig
from haulbook.layout import CHARGE_KEY
from haulbook.plans.inputs import Inputs
from haulbook.sources.readers import DataLocation
from haulbook.sources.schemas import (
    CHARGE_FEED,
    ENRICHMENT_TABLES,
    PROXY_COUNTRIES,
    REPORT_CHARGES,
    Table,
)
from haulbook.sources.workspace import create_scratch_folder
from haulbook.streaming.feed import (
    AccrualLatencyStream,
    FeedQualityStream,
    LatestChangeStream,
)
from haulbook.streaming.items import DeliveryItemStream, FreightReportStream
from haulbook.streaming.sinks import StreamJob
from haulbook.streaming.sources import replay_table

MONITORED_FEED = CHARGE_FEED.only(
    "change_id",
    "changed_at",
    "delete_ind",
    *CHARGE_KEY,
    "carrier_code",
    "rated_cost_usd",
    "accrual_cost_usd",
    "loaded_at",
)


class StreamSpec(NamedTuple):
    """A streaming job's source table and the factory that builds the job for an output location."""

    source: Table
    build: Callable[[SparkSession, DataLocation, ReportConfig, str], StreamJob]


def _create_report_stream(
    spark: SparkSession, data: DataLocation, config: ReportConfig, output: str
) -> StreamJob:
    inputs = Inputs(spark, data, config, *ENRICHMENT_TABLES, PROXY_COUNTRIES)
    return FreightReportStream(
        spark, output, inputs.lookups(), inputs["proxy_countries"], config
    )


STREAMS = {
    "delivery_items": StreamSpec(
        REPORT_CHARGES,
        lambda spark, _, config, out: DeliveryItemStream(spark, out, config),
    ),
    "freight_report": StreamSpec(REPORT_CHARGES, _create_report_stream),
    "latest_changes": StreamSpec(
        MONITORED_FEED, lambda spark, _, __, out: LatestChangeStream(spark, out)
    ),
    "feed_quality": StreamSpec(
        MONITORED_FEED,
        lambda spark, _, config, out: FeedQualityStream(spark, out, config),
    ),
    "accrual_latency": StreamSpec(
        MONITORED_FEED, lambda spark, _, __, out: AccrualLatencyStream(spark, out)
    ),
}


def _replay_stream(
    name: str,
    spark: SparkSession,
    data: DataLocation,
    config: ReportConfig,
    output: str | None,
) -> DataFrame:
    spec = STREAMS[name]
    output = output or create_scratch_folder(spark, "stream")
    job = spec.build(spark, data, config, output)
    job.start(
        replay_table(spark, data, spec.source, f"{output}/replay")
    ).awaitTermination()
    return job.read()


def stream_delivery_items(
    spark: SparkSession,
    data: DataLocation,
    config: ReportConfig = DEFAULT_CONFIG,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update the delivery item table as each item's charges arrive across micro-batches."""
    return _replay_stream("delivery_items", spark, data, config, output)


def stream_freight_report(
    spark: SparkSession,
    data: DataLocation,
    config: ReportConfig = DEFAULT_CONFIG,
    output: str | None = None,
) -> DataFrame:
    """Update the stored freight report after each micro-batch of charges."""
    return _replay_stream("freight_report", spark, data, config, output)


def stream_latest_changes(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Track the latest state of each changed charge, handling late, out-of-order and duplicate changes."""
    return _replay_stream("latest_changes", spark, data, DEFAULT_CONFIG, output)


def stream_feed_quality(
    spark: SparkSession,
    data: DataLocation,
    config: ReportConfig = DEFAULT_CONFIG,
    output: str | None = None,
) -> DataFrame:
    """Compute daily counts of feed changes that arrive late or violate the report's assumptions."""
    return _replay_stream("feed_quality", spark, data, config, output)


def stream_accrual_latency(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Measure the accrual latency of each charge that was seen without an accrual."""
    return _replay_stream("accrual_latency", spark, data, DEFAULT_CONFIG, output)
