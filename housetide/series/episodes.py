"""Detection of outliers, drawdowns and streaks in each region's time series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    date_sub,
    expr,
    max_by,
    min_by,
    row_number,
    size,
    sort_array,
    when,
)

from housetide.functions.numbers import median_of_sorted
from housetide.series.weekly import aggregate_by_region_week, region_week_window


def detect_outliers(
    prices_df: DataFrame,
    radius_weeks: int = 6,
    min_neighbours: int = 6,
    factor: float = 1.5,
) -> DataFrame:
    """Return weekly prices more than ``factor`` times above or below the rolling median.

    The median covers ``radius_weeks`` on each side and excludes the current week.
    """
    preceding = collect_list("price").over(
        region_week_window().rangeBetween(-radius_weeks, -1)
    )
    following = collect_list("price").over(
        region_week_window().rangeBetween(1, radius_weeks)
    )
    price = col("price")
    median = col("neighbour_median")
    direction = when(price > factor * median, "high").when(
        median > factor * price, "low"
    )
    return (
        prices_df.withColumn("neighbours", sort_array(concat(preceding, following)))
        .select(
            "region_id",
            "week_start",
            "price",
            size("neighbours").cast("bigint").alias("neighbour_count"),
            median_of_sorted("neighbours").alias("neighbour_median"),
        )
        .withColumn("direction", direction)
        .filter(f"neighbour_count >= {min_neighbours} AND direction IS NOT NULL")
    )


def compute_max_drawdowns(prices_df: DataFrame) -> DataFrame:
    """Return each region's maximum drawdown and the week its price recovered to the prior peak."""
    trough = F.min(expr("struct(price / peak AS factor, week_start, price, peak)"))
    return (
        prices_df.withColumn("peak", F.max("price").over(region_week_window()))
        .withColumn("trough", trough.over(Window.partitionBy("region_id")))
        .filter("trough.factor < 1")
        .groupBy("region_id", "trough")
        .agg(
            expr("min(week_start) FILTER (WHERE price = trough.peak) AS peak_week"),
            expr(
                "min(week_start) FILTER (WHERE week_start > trough.week_start "
                "AND price >= trough.peak) AS recovery_week"
            ),
        )
        .selectExpr(
            "region_id",
            "peak_week",
            "trough.peak AS peak_price",
            "trough.week_start AS trough_week",
            "trough.price AS trough_price",
            "trough.factor AS trough_factor",
            "recovery_week",
        )
    )


def find_listing_streaks(feed_df: DataFrame, min_steps: int = 4) -> DataFrame:
    """Find streaks of consecutive weekly increases or decreases in a region's active listings.

    Uses gaps and islands: the week number minus the row number per region and direction is
    constant within a streak, so it serves as the grouping key.
    """
    weekly_df = aggregate_by_region_week(
        feed_df.filter("active_listings >= 0"),
        listings=F.max("active_listings").cast("bigint"),
    )
    changes_df = (
        weekly_df.withColumn(
            "before", F.max("listings").over(region_week_window().rangeBetween(-1, -1))
        )
        .filter("listings != before")
        .withColumn("direction", expr("IF(listings > before, 'rising', 'shrinking')"))
    )
    row_num = row_number().over(
        Window.partitionBy("region_id", "direction").orderBy("week_no")
    )
    return (
        changes_df.withColumn("run", col("week_no") - row_num)
        .groupBy("region_id", "direction", "run")
        .agg(
            date_sub(F.min("week_start"), 7).alias("start_week"),
            F.max("week_start").alias("end_week"),
            count("*").alias("step_count"),
            min_by("before", "week_no").alias("start_listings"),
            max_by("listings", "week_no").alias("end_listings"),
        )
        .filter(col("step_count") >= min_steps)
        .select(
            "region_id",
            "start_week",
            "end_week",
            "direction",
            "step_count",
            "start_listings",
            "end_listings",
        )
    )
