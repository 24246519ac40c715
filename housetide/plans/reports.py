"""Metro reports over the star schema.

Periods are the publisher's rolling windows of one, four or twelve weeks, not calendar periods.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from housetide.functions.numbers import decimal_mean, percent
from housetide.plans.star import StarSchema, join_dimensions
from housetide.schema import CLEANED_TYPES, METRO, ONE_WEEK, to_ddl

REPORT_KEY = (
    "period_begin",
    "period_end",
    "state_name",
    "region_type",
    "region_name",
    "duration",
)

# The fact columns that each kind of report reads.
_PRICE_DROPS_COLUMN = "pct_active_listings_with_price_drops"
PEAK_METRICS = (
    "median_sale_price",
    "adj_avg_homes_sold",
    "active_listings",
    _PRICE_DROPS_COLUMN,
)
PRICE_METRICS = (*PEAK_METRICS, "median_sale_ppsf", "median_days_on_market")

# The measures of the weekly price report.
MEASURES = (
    "avg_median_sale_price",
    "avg_median_sale_ppsf",
    "avg_active_listings",
    "avg_active_listings_with_price_drops",
    "avg_median_days_on_market",
    "avg_homes_sold",
)
PRICE_REPORT_SCHEMA = to_ddl(
    {name: CLEANED_TYPES[name] for name in REPORT_KEY}
    | {"count_regions": "bigint"}
    | dict.fromkeys(MEASURES, "double")
)


def get_metro_facts(star: StarSchema, duration: str) -> DataFrame:
    """Return metro facts for ``duration`` with their state, one row per fact and region name."""
    condition = (col("duration") == duration) & (col("region_type") == METRO)
    return join_dimensions(star).filter(condition)


def peak_report(star: StarSchema, duration: str) -> DataFrame:
    """Compute each metro's maximum price, sales, listings and price-drop percentage per window."""
    max_exprs = [f"max({metric}) AS {metric}" for metric in PEAK_METRICS]
    return _group_by_report_key(star, duration, max_exprs).agg(
        F.max("median_sale_price").alias("max_median_sale_price"),
        F.max("adj_avg_homes_sold").alias("max_avg_homes_sold"),
        F.max("active_listings").alias("max_active_listings"),
        percent(F.max(_PRICE_DROPS_COLUMN)).alias(
            "max_active_listings_with_price_drops"
        ),
    )


def price_report(star: StarSchema) -> DataFrame:
    """Compute each metro's unweighted weekly means for the dashboard.

    ``count_regions`` is the number of aggregated fact rows, not distinct regions.
    """

    def mean(metric: str) -> Column:
        return decimal_mean(f"sum({metric})", f"sum({metric}_count)")

    sum_exprs = [f"sum({metric}) AS {metric}" for metric in PRICE_METRICS]
    count_exprs = [f"count({metric}) AS {metric}_count" for metric in PRICE_METRICS]
    means = {
        "avg_median_sale_price": mean("median_sale_price"),
        "avg_median_sale_ppsf": mean("median_sale_ppsf"),
        "avg_active_listings": expr(
            "sum(active_listings) / sum(active_listings_count)"
        ),
        "avg_active_listings_with_price_drops": percent(mean(_PRICE_DROPS_COLUMN)),
        "avg_median_days_on_market": mean("median_days_on_market"),
        "avg_homes_sold": mean("adj_avg_homes_sold"),
    }
    return _group_by_report_key(
        star, ONE_WEEK, ["count(*) AS facts", *sum_exprs, *count_exprs]
    ).agg(
        F.sum("facts").alias("count_regions"),
        *(means[measure].cast("double").alias(measure) for measure in MEASURES),
    )


def _group_by_report_key(
    star: StarSchema, duration: str, partial_aggs: Sequence[str]
) -> GroupedData:
    """Pre-aggregate metro facts per region with ``partial_aggs``, then group by the report key.

    A metro may have thousands of sub-markets under one id. Pre-aggregating reduces it to one row
    per period, which avoids skew and limits fan-out in the region dimension join.
    """
    metro_types = star.region_types.filter(col("region_type") == METRO)
    return (
        star.fact.filter(col("duration") == duration)
        .join(metro_types, "region_type_id")
        .groupBy(
            "period_begin",
            "period_end",
            "duration",
            "region_type",
            "state_code",
            "region_id",
        )
        .agg(*map(expr, partial_aggs))
        .join(star.regions, "region_id", "left")
        .join(star.states, "state_code", "left")
        .groupBy(*REPORT_KEY)
    )
