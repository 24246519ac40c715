"""Time-series trends for states and metros."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, max_by, min_by, when, year

from housetide.dashboard.summaries import (
    METRO_KEY,
    mean_per_measure,
    mean_aggregations,
    rank_metros,
)
from housetide.functions.dates import period_start
from housetide.functions.keys import all_not_null
from housetide.functions.numbers import positive_or_null
from housetide.operators.joins import null_safe_join

LONG_RUN_MEASURES = ("avg_median_sale_price", "avg_median_days_on_market")

# Minimum mean active listings for the medium and large size bands.
MEDIUM_BAND_THRESHOLD = 100
LARGE_BAND_THRESHOLD = 1000


def compute_weekly_trends(
    report: DataFrame, group_cols: Sequence[str] = ("state_name",)
) -> DataFrame:
    """Compute weekly means of all measures, grouped by ``group_cols`` (state by default)."""
    return (
        report.filter(all_not_null("period_begin"))
        .groupBy(*group_cols, "period_begin")
        .agg(F.count("*").alias("report_rows"), *mean_aggregations())
    )


def compute_top_metro_trends(
    report: DataFrame, measure: str = "avg_median_sale_price", count: int = 10
) -> DataFrame:
    """Compute weekly trends for the top ``count`` metros by a measure. Scans ``report`` twice."""
    top_metros = rank_metros(report, [measure], count).select("rank_no", *METRO_KEY)
    # The limit drops no rows. It tells the planner that this side is small enough to broadcast.
    top_metro_rows = null_safe_join(report, top_metros.limit(count), METRO_KEY)
    return compute_weekly_trends(top_metro_rows, ["rank_no", *METRO_KEY]).drop(
        "report_rows"
    )


def compute_long_run_change(
    report: DataFrame, measures: Sequence[str] = LONG_RUN_MEASURES
) -> DataFrame:
    """Compute each metro's total and annualized growth from its first to its latest calendar year."""
    cleaned_report = report.filter(
        all_not_null("region_name", "period_begin")
    ).withColumns(
        {"period_year": year("period_begin")}
        | {name: positive_or_null(name) for name in measures}
    )
    return (
        mean_per_measure(cleaned_report, [*METRO_KEY, "period_year"], measures)
        .groupBy(*METRO_KEY, "measure_name")
        .agg(
            F.min("period_year").alias("first_year"),
            F.max("period_year").alias("last_year"),
            min_by("mean_value", "period_year").alias("start_value"),
            max_by("mean_value", "period_year").alias("end_value"),
        )
        .filter("last_year > first_year")
        .withColumn("total_factor", expr("end_value / start_value"))
        .withColumn(
            "annual_factor", expr("pow(total_factor, 1 / (last_year - first_year))")
        )
    )


def compare_listings_to_peers(report: DataFrame) -> DataFrame:
    """Compare each metro's year-over-year listings growth per quarter with its size-band peers.

    Peer totals are the band totals minus the metro's own values, which avoids a pairwise self-join.
    """
    prior_year_window = (
        Window.partitionBy(*METRO_KEY)
        .orderBy(expr("year(quarter_start) * 4 + quarter(quarter_start)"))
        .rangeBetween(-4, -4)
    )
    prior_listings = col("prior_listings")
    size_band = when(prior_listings < MEDIUM_BAND_THRESHOLD, "small").when(
        prior_listings < LARGE_BAND_THRESHOLD, "medium"
    )
    quarterly_listings = (
        report.filter(
            all_not_null(*METRO_KEY, "period_begin") & (col("avg_active_listings") > 0)
        )
        .groupBy(
            *METRO_KEY, period_start("period_begin", "quarter").alias("quarter_start")
        )
        .agg(avg("avg_active_listings").alias("listings"))
        .withColumn("prior_listings", F.max("listings").over(prior_year_window))
        .filter(prior_listings.isNotNull())
        .withColumn("size_band", size_band.otherwise("large"))
    )
    band_totals = quarterly_listings.groupBy("quarter_start", "size_band").agg(
        (F.count("*") - 1).alias("peer_count"),
        F.sum("listings").alias("band_listings"),
        F.sum("prior_listings").alias("band_prior"),
    )
    peer_factor = "(band_listings - listings) / (band_prior - prior_listings)"
    return (
        null_safe_join(quarterly_listings, band_totals, ["quarter_start", "size_band"])
        .selectExpr(
            *METRO_KEY,
            "quarter_start",
            "size_band",
            "listings",
            "prior_listings",
            "peer_count",
            "listings / prior_listings AS own_factor",
            f"IF(peer_count > 0, {peer_factor}, NULL) AS peer_factor",
        )
        .withColumn("relative_factor", expr("own_factor / peer_factor"))
    )
