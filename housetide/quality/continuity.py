"""Gap and freshness checks for the weekly feed. A series is keyed by region and duration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lead,
    to_date,
)

from housetide.functions.dates import truncate_to_week
from housetide.functions.keys import all_not_null
from housetide.functions.numbers import is_positive
from housetide.schema import LAKE_KEY, WEEKS_IN_DURATION

SERIES_KEY = ("region_id", "duration")
STALE_AFTER_DAYS = 14


def missing_weeks(feed_df: DataFrame) -> DataFrame:
    """Return each gap of consecutive missing weeks between two observed weeks of a series."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("week")
    return (
        _filter_valid_series_rows(feed_df)
        .select(*SERIES_KEY, truncate_to_week("period_end").alias("week"))
        .distinct()
        .withColumn("next_week", lead("week").over(series_window))
        .selectExpr(
            *SERIES_KEY,
            "date_add(week, 7) AS first_missing",
            "date_sub(next_week, 7) AS last_missing",
            "int(datediff(next_week, week) div 7 - 1) AS missing_weeks",
        )
        .filter("missing_weeks > 0")
    )


def check_freshness(
    feed_df: DataFrame, stale_after_days: int = STALE_AFTER_DAYS
) -> DataFrame:
    """Measure each series' lag against the feed's latest period end, not the current date."""
    valid_df = _filter_valid_series_rows(feed_df)
    max_period_end = valid_df.select(F.max("period_end")).scalar()
    return (
        valid_df.groupBy(*SERIES_KEY)
        .agg(
            to_date(F.max("period_end")).alias("latest_end"),
            F.max("last_updated").alias("latest_updated"),
        )
        .withColumn("days_behind", datediff(max_period_end, "latest_end"))
        .withColumn("is_stale", col("days_behind") > stale_after_days)
    )


def summarise_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Summarise each delivery's size, coverage and completeness to detect truncated downloads."""
    return deliveries_df.groupBy("delivered_at").agg(
        count("*").alias("row_count"),
        count_distinct("region_id").alias("region_count"),
        to_date(F.max("period_end")).alias("latest_end"),
        count_if(~all_not_null(*LAKE_KEY)).alias("incomplete_keys"),
        (count_if(is_positive("median_sale_price")) / count("*")).alias("priced_share"),
    )


def _filter_valid_series_rows(feed_df: DataFrame) -> DataFrame:
    is_known_duration = col("duration").isin(*WEEKS_IN_DURATION)
    return feed_df.filter(all_not_null("region_id", "period_end") & is_known_duration)
