"""Registry of warehouse tables: their names, builders and sort orders."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last

from housetide.plans.reports import REPORT_KEY, peak_report, price_report
from housetide.plans.star import (
    StarSchema,
    region_dimension,
    region_type_dimension,
    state_dimension,
)
from housetide.schema import FOUR_WEEKS, ONE_WEEK, TWELVE_WEEKS

STATE_LOOKUP = "state_lookup"
STAGED_VIEW = "staged_market"
CLEANED_VIEW = "cleaned_market"
FACT = "fact_market"
PRICE_REPORT = "sale_price_weekly"

DIMENSIONS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "dim_region": region_dimension,
    "dim_region_type": region_type_dimension,
    "dim_state": state_dimension,
}

REPORTS: dict[str, Callable[[StarSchema], DataFrame]] = {
    "report_weekly": partial(peak_report, duration=ONE_WEEK),
    "report_monthly": partial(peak_report, duration=FOUR_WEEKS),
    "report_quarterly": partial(peak_report, duration=TWELVE_WEEKS),
    PRICE_REPORT: price_report,
}

MARTS = (*DIMENSIONS, FACT, *REPORTS)

_DIMENSION_SORT_KEYS = {
    "dim_region": ("region_name", "region_id"),
    "dim_region_type": ("region_type", "region_type_id"),
    "dim_state": ("state_code",),
}


def register_temp_view(name: str, df: DataFrame) -> DataFrame:
    """Register ``df`` as a temporary view and return a DataFrame that reads from it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def sort_table(table: str, df: DataFrame) -> DataFrame:
    """Sort dimensions by label, the price report by latest period, other reports by highest price.

    The remaining key columns break ties, which also keeps the sort's range partitions balanced.
    """
    if table in DIMENSIONS:
        return df.orderBy(*_DIMENSION_SORT_KEYS[table])
    sort_col = "period_begin" if table == PRICE_REPORT else "max_median_sale_price"
    tie_breakers = [name for name in REPORT_KEY if name != sort_col]
    return df.orderBy(desc_nulls_last(sort_col), *tie_breakers)
