"""Named dashboard queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from housetide.dashboard import panels, selections, summaries, trends
from housetide.plans.layers import load_price_report
from housetide.plans.marts import PRICE_REPORT
from housetide.sources.inputs import Inputs
from housetide.sources.scratch import materialize
from housetide.sources.warehouse import Warehouse


def state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time means of the six measures per state."""
    return summaries.summarize_states(load_price_report(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten states for each measure."""
    return summaries.rank_states(load_price_report(spark, data_dir))


def top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten metros by price, price per square foot, sales, listings and days on market."""
    return summaries.rank_metros(load_price_report(spark, data_dir))


def state_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each state's weekly ranks by price and price per square foot."""
    return summaries.summarize_weekly_state_ranks(load_price_report(spark, data_dir))


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly trends of the six measures per state."""
    return trends.compute_weekly_trends(load_price_report(spark, data_dir))


def top_region_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly trends for the ten most expensive metros."""
    return trends.compute_top_metro_trends(
        materialize(load_price_report(spark, data_dir))
    )


def metro_long_run_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metro's change in price and days on market from its first year to its latest."""
    return trends.compute_long_run_change(load_price_report(spark, data_dir))


def listings_vs_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each metro's year-over-year listings growth with markets of similar size."""
    return trends.compare_listings_to_peers(load_price_report(spark, data_dir))


def drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report rows matching each saved selection of states, metros and dates."""
    saved_selections = Inputs(spark, data_dir).selections()
    return selections.apply_selections(
        load_price_report(spark, data_dir), saved_selections
    )


def serve_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the report once, then build rankings and trends for each saved selection."""
    warehouse = Warehouse.for_one_run(spark)
    warehouse.replace(PRICE_REPORT, load_price_report(spark, data_dir))
    return panels.build_saved_panels(warehouse, Inputs(spark, data_dir).selections())


def compare_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the weekly values of the first three metros in each saved selection."""
    saved_selections = Inputs(spark, data_dir).selections()
    return selections.build_comparison_series(
        load_price_report(spark, data_dir), saved_selections
    )
