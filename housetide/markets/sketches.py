"""Approximate aggregations using fixed-size sketches that merge across any number of tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    year,
)

from housetide.functions.dates import truncate_to_month, period_start
from housetide.functions.keys import all_not_null
from housetide.functions.numbers import is_positive
from housetide.schema import COUNTY, METRO, ONE_WEEK

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
# HyperLogLog with 2^14 buckets has a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def estimate_price_quantiles(feed: DataFrame) -> DataFrame:
    """Estimate quantiles of weekly sale prices per year, for metros and for counties."""
    estimates = percentile_approx(
        "median_sale_price", list(QUANTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        feed.filter(
            (col("duration") == ONE_WEEK) & col("region_type").isin(METRO, COUNTY)
        )
        .filter(all_not_null("period_begin") & is_positive("median_sale_price"))
        .groupBy("region_type", year("period_begin").alias("period_year"))
        .agg(
            count("*").alias("value_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def build_monthly_coverage_sketches(feed: DataFrame) -> DataFrame:
    """Return a monthly row count and HLL sketch of region ids for rows with a positive price."""
    return (
        feed.filter(
            all_not_null("region_id", "period_begin") & is_positive("median_sale_price")
        )
        .groupBy(truncate_to_month("period_begin").alias("month"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("region_id", _HLL_LG_CONFIG_K).alias("regions"),
        )
    )


def coverage(monthly_sketches: DataFrame) -> DataFrame:
    """Merge sketches into row counts and distinct region estimates by month, year and overall."""
    period_starts = {
        "year": period_start("month", "year"),
        "all": lit(None).cast("date"),
    }
    return (
        monthly_sketches.withColumns(period_starts)
        .unpivot(
            ["row_count", "regions"], ["month", *period_starts], "grain", "period_start"
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("regions")).alias("region_estimate"),
        )
    )
