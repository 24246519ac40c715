"""Market balance metrics and health scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    median,
    stddev_pop,
    year,
)

from housetide.functions.dates import truncate_to_week, truncate_to_month
from housetide.functions.numbers import clamp
from housetide.markets.scope import filter_weekly_metro_rows
from housetide.operators.joins import null_safe_join
from housetide.sources.scratch import materialize

# Weeks of supply below which a metro is a sellers' market, and above which it is a buyers' market.
SELLERS_MARKET_THRESHOLD = 17
BUYERS_MARKET_THRESHOLD = 26

# Market health indicators, each transformed so that higher is better.
HEALTH_INDICATORS = {
    "price_growth": "IF(median_sale_price_yoy > -1, log1p(median_sale_price_yoy), NULL)",
    "tight_supply": "IF(weeks_of_supply > 0, -ln(weeks_of_supply), NULL)",
    "speed_of_sale": "IF(median_days_on_market > 0, -ln(median_days_on_market), NULL)",
    "firm_prices": (
        "IF(pct_active_listings_with_price_drops BETWEEN 0 AND 1, "
        "-sqrt(pct_active_listings_with_price_drops), NULL)"
    ),
}
HEALTH_METRICS = (
    "median_sale_price_yoy",
    "weeks_of_supply",
    "median_days_on_market",
    "pct_active_listings_with_price_drops",
    "active_listings",
)
# Each indicator is clamped to this many standard deviations from the mean.
_MAX_Z_SCORE = 3.0


def compute_monthly_balance(cleaned: DataFrame) -> DataFrame:
    """Count weekly metro rows in sellers', balanced and buyers' markets per state and month."""
    supply = col("weeks_of_supply")
    sellers_rows = count_if(supply < SELLERS_MARKET_THRESHOLD)
    return (
        filter_weekly_metro_rows(cleaned, "state_name", "period_begin")
        .filter(supply > 0)
        .groupBy("state_name", truncate_to_month("period_begin").alias("period_month"))
        .agg(
            sellers_rows.alias("sellers_rows"),
            count_if(
                supply.between(SELLERS_MARKET_THRESHOLD, BUYERS_MARKET_THRESHOLD)
            ).alias("balanced_rows"),
            count_if(supply > BUYERS_MARKET_THRESHOLD).alias("buyers_rows"),
            (sellers_rows / count("*")).alias("sellers_share"),
            avg("avg_sale_to_list_ratio").cast("double").alias("mean_sale_to_list"),
        )
    )


def compute_health_scores(cleaned: DataFrame) -> DataFrame:
    """Compute a yearly score from 0 to 100 for each metro and state; 50 is that year's average.

    Each metro indicator is the median of its weekly values, for robustness to outliers, expressed
    as a z-score across all metros that year. The mean of a metro's non-null z-scores is mapped to
    the 0-100 scale. State values are averages of metro values, weighted by active listings.
    """
    metros = materialize(_compute_yearly_indicators(cleaned))
    yearly_stats = metros.groupBy("period_year").agg(
        *(avg(indicator).alias(f"{indicator}_mean") for indicator in HEALTH_INDICATORS),
        *(
            stddev_pop(indicator).alias(f"{indicator}_spread")
            for indicator in HEALTH_INDICATORS
        ),
    )
    scored = (
        null_safe_join(metros, yearly_stats, ["period_year"])
        .withColumns(
            {indicator: _clamped_z_score(indicator) for indicator in HEALTH_INDICATORS}
        )
        .withColumn("signs", array_compact(array(*HEALTH_INDICATORS)))
        .filter("size(signs) > 0")
        .withColumn(
            "total", F.expr("aggregate(signs, 0D, (total, sign) -> total + sign)")
        )
        .withColumn("health_score", F.expr("50 * (1 + tanh(total / size(signs)))"))
    )
    state_keys = ["period_year", "state_name"]
    metrics = [*HEALTH_INDICATORS, "health_score"]
    return (
        scored.groupingSets(
            [state_keys, [*state_keys, "region_name"]], *state_keys, "region_name"
        )
        .agg(
            F.expr("IF(grouping(region_name) = 1, 'state', 'metro') AS geo_level"),
            count("*").alias("metro_count"),
            *(_weighted_mean(metric, "listings") for metric in metrics),
        )
        .select("geo_level", *state_keys, "region_name", "metro_count", *metrics)
    )


def _compute_yearly_indicators(cleaned: DataFrame) -> DataFrame:
    """Compute each metro's yearly median indicators and listings.

    Rows are pre-aggregated by week, so each median buffers only one value per week.
    """
    group_keys = ["state_name", "region_name", "period_year"]
    return (
        filter_weekly_metro_rows(cleaned, "state_name", "period_begin")
        .withColumn("period_year", year("period_begin"))
        .groupBy(*group_keys, truncate_to_week("period_begin"))
        .agg(
            F.expr("sum(greatest(active_listings, 1)) AS listings"),
            *(
                F.expr(f"avg({expr}) AS {indicator}")
                for indicator, expr in HEALTH_INDICATORS.items()
            ),
        )
        .groupBy(*group_keys)
        .agg(
            *(
                median(metric).alias(metric)
                for metric in ("listings", *HEALTH_INDICATORS)
            )
        )
    )


def _clamped_z_score(indicator: str) -> Column:
    z_score = F.expr(
        f"({indicator} - {indicator}_mean) / greatest({indicator}_spread, 1e-6)"
    )
    return clamp(z_score, _MAX_Z_SCORE)


def _weighted_mean(column: str, weight: str) -> Column:
    total_weight = f"sum({weight}) FILTER (WHERE {column} IS NOT NULL)"
    return F.expr(f"sum({column} * {weight}) / {total_weight} AS {column}")
