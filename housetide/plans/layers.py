"""Load the model layers used for analysis from a directory of input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from housetide.plans.cleaning import clean
from housetide.plans.reports import PRICE_METRICS, price_report
from housetide.plans.star import StarSchema, build_star_from_feed
from housetide.schema import METRICS
from housetide.sources.inputs import Inputs


def load_cleaned_rows(
    spark: SparkSession, data_dir: str, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Load cleaned rows from the data lake with the given metrics."""
    inputs = Inputs(spark, data_dir)
    return clean(inputs.lake(), inputs.states(), metrics)


def load_star_schema(
    spark: SparkSession, data_dir: str, metrics: Sequence[str] = METRICS
) -> StarSchema:
    """Build the star schema from the data lake with the given metrics."""
    inputs = Inputs(spark, data_dir)
    return build_star_from_feed(inputs.lake(), inputs.states(), metrics)


def load_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly price report without sorting or materializing it."""
    return price_report(load_star_schema(spark, data_dir, PRICE_METRICS))
