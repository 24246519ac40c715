"""Aggregations and window specs by region and calendar week."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from housetide.functions.dates import truncate_to_week, week_number
from housetide.functions.keys import all_not_null
from housetide.functions.numbers import is_positive
from housetide.schema import ONE_WEEK


def aggregate_by_region_week(feed: DataFrame, **aggregations: Column) -> DataFrame:
    """Aggregate one-week rows by ``region_id`` and ``week_start`` (Monday), and add ``week_no``."""
    return (
        feed.filter(
            (col("duration") == ONE_WEEK) & all_not_null("region_id", "period_begin")
        )
        .groupBy("region_id", truncate_to_week("period_begin").alias("week_start"))
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .withColumn("week_no", week_number("week_start"))
    )


def weekly_prices(feed: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return each region's maximum valid sale ``price`` per week, omitting weeks without one."""
    valid_rows = feed.filter(is_positive("median_sale_price"))
    return aggregate_by_region_week(
        valid_rows, price=F.max("median_sale_price"), **extra_aggs
    )


def region_week_window() -> WindowSpec:
    """Return a per-region window ordered by week, so range frames count calendar weeks."""
    return Window.partitionBy("region_id").orderBy("week_no")


def trailing_weeks_window(span: int) -> WindowSpec:
    """Return a per-region window of the last ``span`` calendar weeks, including the current one."""
    return region_week_window().rangeBetween(1 - span, 0)
