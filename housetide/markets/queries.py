"""Market comparison queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from housetide.markets import (
    affordability,
    health,
    indexes,
    rollups,
    similarity,
    sketches,
)
from housetide.plans.layers import load_cleaned_rows, load_price_report
from housetide.series.weekly import weekly_prices
from housetide.sources.inputs import Inputs
from housetide.sources.scratch import new_run_folder, write_table


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly metro sales and prices by state, division, census region and nation."""
    cleaned = load_cleaned_rows(
        spark, data_dir, ["median_sale_price", "adj_avg_homes_sold"]
    )
    return rollups.roll_up_by_geography(cleaned)


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each metro's metrics by calendar month, quarter and year."""
    return rollups.roll_up_by_calendar(load_price_report(spark, data_dir))


def county_vs_metro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare county and metro metrics per state and week."""
    cleaned = load_cleaned_rows(
        spark, data_dir, ["median_sale_price", "active_listings"]
    )
    return rollups.compare_counties_to_metros(cleaned)


def affordability_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metro's national price tier per year, along with its previous year's tier."""
    return affordability.assign_price_tiers(load_price_report(spark, data_dir))


def state_weighted_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's yearly median metro price, weighted by homes sold."""
    cleaned = load_cleaned_rows(
        spark, data_dir, ["median_sale_price", "adj_avg_homes_sold"]
    )
    return affordability.compute_sales_weighted_medians(cleaned)


def market_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly metro rows in sellers', balanced and buyers' markets per state and month."""
    cleaned = load_cleaned_rows(
        spark, data_dir, ["weeks_of_supply", "avg_sale_to_list_ratio"]
    )
    return health.compute_monthly_balance(cleaned)


def market_health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly health score from 0 to 100 for each metro and state."""
    return health.compute_health_scores(
        load_cleaned_rows(spark, data_dir, health.HEALTH_METRICS)
    )


def state_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained monthly price index per state."""
    return indexes.compute_chained_state_index(
        load_cleaned_rows(spark, data_dir, ["median_sale_price"])
    )


def mix_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a national weekly price index, adjusted for changes in which regions report."""
    return indexes.compute_national_index(weekly_prices(Inputs(spark, data_dir).lake()))


def comparable_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each metro's five most similar metros.

    Similarity is based on price, price per square foot, active listings and days on market.
    """
    return similarity.find_similar_metros(Inputs(spark, data_dir).lake())


def price_comovement(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each metro, find the same-state metro with the most correlated price changes."""
    return similarity.find_most_correlated_metros(
        load_cleaned_rows(spark, data_dir, ["median_sale_price"])
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly price quantiles for metros and for counties."""
    return sketches.estimate_price_quantiles(Inputs(spark, data_dir).lake())


def approx_region_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of reporting regions from persisted monthly sketches."""
    monthly_sketches = sketches.build_monthly_coverage_sketches(
        Inputs(spark, data_dir).lake()
    )
    return sketches.coverage(
        write_table(monthly_sketches, new_run_folder(spark, "coverage"))
    )
