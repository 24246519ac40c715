"""Metro similarity by feature distance and by price correlation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, log

from housetide.functions.dates import truncate_to_week, week_number
from housetide.functions.keys import all_not_null
from housetide.functions.numbers import is_positive
from housetide.markets.scope import filter_weekly_metro_rows
from housetide.operators.correlation import find_most_correlated
from housetide.operators.neighbours import find_nearest_neighbours
from housetide.schema import METRO, ONE_WEEK

SIMILARITY_FEATURES = {
    "mean_price": "median_sale_price",
    "mean_ppsf": "median_sale_ppsf",
    "mean_listings": "active_listings",
    "mean_days": "median_days_on_market",
}


def compute_region_features(feed: DataFrame, features: Mapping[str, str]) -> DataFrame:
    """Average the given metrics per region, using one-week rows where all of them are positive."""
    return (
        feed.filter((col("duration") == ONE_WEEK) & all_not_null("region_id"))
        .filter(is_positive(*features.values()))
        .groupBy("region_id")
        .agg(*(avg(metric).alias(feature) for feature, metric in features.items()))
    )


def find_similar_metros(feed: DataFrame, k: int = 5) -> DataFrame:
    """Find each metro's ``k`` nearest neighbours nationwide.

    Features are log-transformed so that distances reflect ratios.
    """
    metros = compute_region_features(
        feed.filter(col("region_type") == METRO), SIMILARITY_FEATURES
    )
    feature_vector = array(*(log(feature) for feature in SIMILARITY_FEATURES))
    points = metros.select(col("region_id").alias("id"), feature_vector.alias("point"))
    return find_nearest_neighbours(points, len(SIMILARITY_FEATURES), k).selectExpr(
        "id AS region_id", "rank_no", "neighbour_id", "distance"
    )


def find_most_correlated_metros(cleaned: DataFrame, min_weeks: int = 26) -> DataFrame:
    """For each metro, find the same-state metro with the most correlated weekly log returns."""
    previous_week_window = (
        Window.partitionBy("state_name", "region_id")
        .orderBy("week_no")
        .rangeBetween(-1, -1)
    )
    log_returns = (
        filter_weekly_metro_rows(cleaned, "state_name", "region_id", "period_begin")
        .filter("median_sale_price > 0")
        .groupBy(
            "state_name",
            "region_id",
            truncate_to_week("period_begin").alias("week_start"),
        )
        .agg(expr("max(double(median_sale_price)) AS price"))
        .withColumn("week_no", week_number("week_start"))
        .withColumn(
            "move", log(col("price") / F.max("price").over(previous_week_window))
        )
        .filter(all_not_null("move"))
        .selectExpr(
            "state_name AS pool", "region_id AS id", "week_no AS time", "move AS value"
        )
    )
    return find_most_correlated(log_returns, min_weeks).withColumnsRenamed(
        {"pool": "state_name", "id": "region_id", "overlap": "common_weeks"}
    )
