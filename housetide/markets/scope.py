"""Shared row filter for market comparisons."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from housetide.functions.keys import all_not_null
from housetide.schema import METRO, ONE_WEEK


def filter_weekly_metro_rows(df: DataFrame, *required_columns: str) -> DataFrame:
    """Return one-week metro rows with no nulls in ``required_columns``."""
    is_metro_week = (col("region_type") == METRO) & (col("duration") == ONE_WEEK)
    return df.filter(is_metro_week & all_not_null(*required_columns))
