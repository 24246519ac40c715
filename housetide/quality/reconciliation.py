"""Reconciliation of published metrics against values recomputed from the feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    struct,
    to_date,
    unix_date,
    when,
)

from housetide.functions.dates import weeks_in_duration
from housetide.functions.keys import all_not_null
from housetide.functions.numbers import finite_or_null, is_finite, is_positive
from housetide.schema import FOUR_WEEKS, LAKE_KEY, ONE_WEEK, TWELVE_WEEKS

DAYS_IN_52_WEEKS = 364
YOY_TOLERANCE = 0.005
SALES_TOLERANCE = 0.1

# Time bucket size for the range join, chosen so that a window spans at most two buckets.
_BUCKET_DAYS = 84


def reconcile_price_change(
    feed_df: DataFrame, tolerance: float = YOY_TOLERANCE
) -> DataFrame:
    """Recompute the 52-week price change from history and compare it with the published value."""
    prior_year_window = (
        Window.partitionBy("region_id", "duration")
        .orderBy(unix_date("end_date"))
        .rangeBetween(-DAYS_IN_52_WEEKS, -DAYS_IN_52_WEEKS)
    )
    price_metrics = struct(
        col("median_sale_price").alias("price"),
        finite_or_null("median_sale_price_yoy").alias("change"),
    )
    within_tolerance = (
        expr("round(abs(computed_factor - published_factor), 9)") < tolerance
    )
    return (
        feed_df.filter(all_not_null("region_id", "duration", "period_end"))
        .filter(is_positive("median_sale_price"))
        .groupBy("region_id", "duration", to_date("period_end").alias("end_date"))
        .agg(F.max(price_metrics).alias("highest"))
        .withColumn("prior_price", F.max("highest.price").over(prior_year_window))
        .filter(all_not_null("prior_price"))
        .selectExpr(
            "region_id",
            "duration",
            "end_date",
            "highest.price",
            "prior_price",
            "highest.price / prior_price AS computed_factor",
            "1 + highest.change AS published_factor",
        )
        .withColumn("agrees", within_tolerance)
    )


def reconcile_windows(
    feed_df: DataFrame, tolerance: float = SALES_TOLERANCE
) -> DataFrame:
    """Compare each four- and twelve-week sales value with the mean of the weeks it covers.

    The range join runs as an equi-join on region and time bucket, so each window is compared only
    with nearby weeks instead of the region's full history.
    """
    weekly_df = _aggregate_sales(feed_df, ONE_WEEK).selectExpr(
        "region_id AS week_region",
        "least(period_begin, period_end) AS week_from",
        "greatest(period_begin, period_end) AS week_to",
        "reported_sales AS week_sales",
    )
    last_bucket = _time_bucket_sql("greatest(period_begin, period_end)")
    multi_week_df = _aggregate_sales(feed_df, FOUR_WEEKS, TWELVE_WEEKS).withColumn(
        "slot",
        expr(f"explode(sequence({_time_bucket_sql('period_begin')}, {last_bucket}))"),
    )
    join_condition = expr(
        f"region_id = week_region AND slot = {_time_bucket_sql('week_from')} "
        "AND week_from >= period_begin AND week_to <= period_end"
    )
    within_tolerance = expr("round(abs(reported_sales - weekly_mean), 6)") < tolerance
    return (
        multi_week_df.join(weekly_df, join_condition, "left")
        .groupBy(*LAKE_KEY, "reported_sales")
        .agg(
            count("week_sales").alias("weeks_found"),
            avg("week_sales").alias("weekly_mean"),
        )
        .withColumn(
            "agrees", when(col("weeks_found") == weeks_in_duration(), within_tolerance)
        )
    )


def _aggregate_sales(feed_df: DataFrame, *durations: str) -> DataFrame:
    return (
        feed_df.filter(col("duration").isin(*durations) & all_not_null(*LAKE_KEY))
        .filter(is_finite("adjusted_average_homes_sold"))
        .groupBy(*LAKE_KEY)
        .agg(F.max("adjusted_average_homes_sold").alias("reported_sales"))
    )


def _time_bucket_sql(timestamp_expr: str) -> str:
    return f"unix_date(to_date({timestamp_expr})) div {_BUCKET_DAYS}"
