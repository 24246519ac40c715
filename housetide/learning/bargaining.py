"""Estimate how market conditions relate to the sale-to-list ratio."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from housetide.functions.numbers import is_finite
from housetide.operators.regression import fit_least_squares
from housetide.schema import COUNTY, METRO, ONE_WEEK

_EFFECT_COLUMNS = {
    "median_days_on_market": "days_effect",
    "weeks_of_supply": "supply_effect",
    "percent_active_listings_with_price_drops": "drops_effect",
}


def estimate_sale_to_list_effects(feed: DataFrame, min_rows: int = 30) -> DataFrame:
    """Fit a linear regression of the sale-to-list ratio on market conditions per region type."""
    valid_rows = feed.filter(
        (col("duration") == ONE_WEEK)
        & col("region_type").isin(METRO, COUNTY)
        & is_finite(
            "average_sale_to_list_ratio", "median_days_on_market", "weeks_of_supply"
        )
        & col("percent_active_listings_with_price_drops").between(0, 1)
    )
    fits = fit_least_squares(
        valid_rows, ["region_type"], list(_EFFECT_COLUMNS), "average_sale_to_list_ratio"
    )
    return fits.filter(col("row_count") >= min_rows).withColumnsRenamed(_EFFECT_COLUMNS)
