"""A seasonal forecast of weekly deliveries per region.

Regions share the same seasonality, so it is estimated from their total, which has the least sampling noise. Each
year of history is scaled to the latest year's level, and a week's seasonal baseline is its mean across those years.
The baseline is multiplied by the latest year-over-year growth and allocated to regions by their share of the past
year's volume. With less than a year of history, the forecast falls back to the latest quarter's mean.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulbook.functions.measures import safe_divide, unit_sum
from haulbook.functions.routing import PLANNED_REGIONS
from haulbook.operators.summaries import count_distinct_values, union_by_name

WEEKS_PER_QUARTER = 13
WEEKS_PER_YEAR = 52


def weekly_volume_forecast(
    charges: DataFrame,
    first_week: date,
    weeks: int = WEEKS_PER_QUARTER,
    regions: Sequence[str] = PLANNED_REGIONS,
) -> DataFrame:
    """Return forecast and actual distinct delivery counts per region and week, starting at ``first_week``.

    The forecast uses all shipments before ``first_week`` and no others. Weeks start on that date's weekday.
    """
    if not 1 <= weeks <= WEEKS_PER_YEAR:
        raise ValueError(f"a forecast covers 1 to {WEEKS_PER_YEAR} weeks, not {weeks}")
    weekly_df = _with_total_forecast(
        _count_weekly_deliveries(charges, first_week, weeks, regions)
    )

    def build_region_forecast(index: int, region: str) -> Column:
        share = safe_divide(
            _window_aggregate("sum", f"region_{index}", "year = -1"),
            _window_aggregate("sum", "total", "year = -1"),
        )
        return F.struct(
            F.lit(region).alias("dest_region"),
            F.date_add(F.lit(first_week), (7 * F.col("week")).cast("int")).alias(
                "week_start"
            ),
            F.col(f"region_{index}").alias("actual_deliveries"),
            (F.col("forecast") * F.coalesce(share, F.lit(1 / len(regions)))).alias(
                "forecast_deliveries"
            ),
        )

    region_forecasts = F.array(
        *(
            build_region_forecast(*indexed_region)
            for indexed_region in enumerate(regions)
        )
    )
    return (
        weekly_df.withColumn("regions", region_forecasts)
        .filter("week >= 0")
        .select(F.inline("regions"))
    )


def _count_weekly_deliveries(
    charges: DataFrame, first_week: date, weeks: int, regions: Sequence[str]
) -> DataFrame:
    """Return zero-filled weekly counts per region since the first shipment, indexed by offset from ``first_week``."""
    shipments = charges.select(
        (F.array_position(F.lit(list(regions)), F.trim("dest_region")) - 1).alias(
            "region"
        ),
        F.floor(F.datediff("ship_date", F.lit(first_week)) / 7).alias("week"),
        "delivery_id",
    ).filter(f"region >= 0 AND week < {weeks}")
    delivery_counts = count_distinct_values(
        shipments, ["region", "week"], "delivery_id", "deliveries"
    )
    week_spine = charges.sparkSession.range(
        -WEEKS_PER_YEAR, weeks, numPartitions=1
    ).toDF("week")
    region_cols = [f"region_{index}" for index in range(len(regions))]
    count_exprs = (
        unit_sum("deliveries", name, f"region = {index}")
        for index, name in enumerate(region_cols)
    )
    weeks_to_next_row = F.lead("week", default=weeks).over(
        Window.orderBy("week")
    ) - F.col("week")
    return (
        union_by_name([delivery_counts, week_spine])
        .groupBy("week")
        .agg(*count_exprs)
        .withColumn("span", weeks_to_next_row)
        .selectExpr("*", "explode(sequence(0, span - 1)) AS later")
        .selectExpr(
            "week + later AS week",
            *(f"IF(later = 0, {name}, 0) AS {name}" for name in region_cols),
        )
        .withColumns(
            {
                "total": F.expr(" + ".join(region_cols)),
                "year": F.floor(F.col("week") / WEEKS_PER_YEAR),
                "week_of_year": F.pmod("week", F.lit(WEEKS_PER_YEAR)),
            }
        )
    )


def _window_aggregate(
    agg_func: str, value: str, condition: str, *partition_cols: str
) -> Column:
    """Build a conditional window aggregate. The series has one row per week, so windows stay small at any volume."""
    return F.expr(f"{agg_func}(IF({condition}, {value}, NULL))").over(
        Window.partitionBy(*partition_cols)
    )


def _with_total_forecast(weekly_df: DataFrame) -> DataFrame:
    derived_cols = {
        "recent_mean": _window_aggregate(
            "avg", "total", f"week BETWEEN -{WEEKS_PER_QUARTER} AND -1"
        ),
        # Start the history at the first week with substantial volume to exclude early outlier dates.
        "known": F.col("week").between(
            _window_aggregate("min", "week", "week < 0 AND total > recent_mean / 10"),
            -1,
        ),
        "latest": _window_aggregate(
            "max", "total", "known AND year = -1", "week_of_year"
        ),
        "level": safe_divide(
            _window_aggregate("sum", "total", "known", "year"),
            _window_aggregate("sum", "latest", "known", "year"),
        ),
        "years": _window_aggregate("sum", "level", "known", "week_of_year"),
        "season": safe_divide(
            _window_aggregate(
                "sum", "total", "known AND level IS NOT NULL", "week_of_year"
            ),
            "years",
        ),
    }
    for name, expr in derived_cols.items():
        weekly_df = weekly_df.withColumn(name, expr)

    growth = F.coalesce(
        safe_divide(F.lit(1), _window_aggregate("max", "level", "year = -2")),
        F.lit(1.0),
    )
    # Poisson noise alone gives counts a variance equal to their mean; treat only the excess variance as seasonality.
    mean, variance = (
        _window_aggregate(agg_func, "season", "week >= 0")
        for agg_func in ("avg", "var_samp")
    )
    seasonal_weight = F.greatest(
        1
        - safe_divide(
            _window_aggregate("avg", "try_divide(season, years)", "week >= 0"), variance
        ),
        F.lit(0.0),
    )
    seasonal_forecast = growth * (mean + seasonal_weight * (F.col("season") - mean))
    return weekly_df.withColumn(
        "forecast", F.coalesce(seasonal_forecast, "recent_mean")
    )
