"""Column names and types for the weekly feed and its downstream models.

The feed is panel data pre-aggregated by the publisher, with one row per region, period and
duration. All columns are nullable and the key is not enforced.
"""

from collections.abc import Mapping

DESCRIPTOR_TYPES = {
    "period_begin": "timestamp_ntz",
    "period_end": "timestamp_ntz",
    "region_type": "string",
    "region_type_id": "bigint",
    "region_name": "string",
    "region_id": "bigint",
    "duration": "string",
}

# The publisher's metrics in file order. In a file, each is followed by its year-over-year column.
FEED_METRICS = (
    "adjusted_average_new_listings",
    "average_pending_sales_listing_updates",
    "off_market_in_two_weeks",
    "adjusted_average_homes_sold",
    "median_new_listing_price",
    "median_sale_price",
    "median_days_to_close",
    "median_new_listing_ppsf",
    "active_listings",
    "median_days_on_market",
    "percent_active_listings_with_price_drops",
    "age_of_inventory",
    "weeks_of_supply",
    "median_pending_sqft",
    "average_sale_to_list_ratio",
    "median_sale_ppsf",
)

# The same metrics, with the column names and order used by the models.
CURRENT_METRICS = (
    "active_listings",
    "pct_active_listings_with_price_drops",
    "adj_avg_new_listings",
    "avg_pending_sales_listing_updates",
    "adj_avg_homes_sold",
    "avg_sale_to_list_ratio",
    "median_sale_price",
    "median_sale_ppsf",
    "median_new_listing_price",
    "median_new_listing_ppsf",
    "median_days_on_market",
    "median_days_to_close",
    "median_pending_sqft",
    "age_of_inventory",
    "weeks_of_supply",
    "off_market_in_two_weeks",
)
METRICS = (*CURRENT_METRICS, *(f"{metric}_yoy" for metric in CURRENT_METRICS))
COUNT_METRICS = ("active_listings", "off_market_in_two_weeks")
DECIMAL_METRICS = tuple(metric for metric in METRICS if metric not in COUNT_METRICS)

DECIMAL_TYPE = "decimal(38,9)"

CLEANED_DESCRIPTOR_TYPES = {
    "period_begin": "timestamp_ntz",
    "period_end": "timestamp_ntz",
    "region_type": "string",
    "region_type_id": "bigint",
    "region_name": "string",
    "state_code": "string",
    "state_name": "string",
    "region": "string",
    "division": "string",
    "region_id": "bigint",
    "duration": "string",
}
CLEANED_TYPES = (
    CLEANED_DESCRIPTOR_TYPES
    | {
        metric: "bigint" if metric in COUNT_METRICS else DECIMAL_TYPE
        for metric in METRICS
    }
    | {"last_updated": "timestamp"}
)

LAKE_KEY = ("period_begin", "period_end", "region_id", "duration")

METRO = "metro"
COUNTY = "county"
ONE_WEEK = "1 weeks"
FOUR_WEEKS = "4 weeks"
TWELVE_WEEKS = "12 weeks"
WEEKS_IN_DURATION = {ONE_WEEK: 1, FOUR_WEEKS: 4, TWELVE_WEEKS: 12}


def to_ddl(types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in types.items())


def _build_feed_types() -> dict[str, str]:
    types = dict(DESCRIPTOR_TYPES)
    for metric in FEED_METRICS:
        types[metric] = "int" if metric in COUNT_METRICS else "double"
        types[f"{metric}_yoy"] = "double"
    return types | {"last_updated": "timestamp_ntz"}


FEED_TYPES = _build_feed_types()
FEED_COLUMNS = tuple(FEED_TYPES)
FEED_SCHEMA = to_ddl(FEED_TYPES)
KEY_SCHEMA = to_ddl({name: FEED_TYPES[name] for name in LAKE_KEY})
DELIVERY_SCHEMA = f"delivered_at timestamp_ntz, {FEED_SCHEMA}"

# Payload columns: everything except the key and the update timestamp.
CONTENT_COLUMNS = tuple(
    name for name in FEED_COLUMNS if name not in (*LAKE_KEY, "last_updated")
)
