"""SparkSession factory with defaults tuned for this library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Spark renders the plan as text on every AQE update, which is slow in the default, detailed mode.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A report generates dozens of classes. Cache more than the default 100 to avoid recompiling them across jobs.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Each broadcast table allocates at least one memory page per executor, and a report broadcasts eight tiny tables.
    "spark.buffer.pageSize": "4m",
    # Capturing the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("haulbook").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
