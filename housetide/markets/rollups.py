"""Rollups over the geography and calendar dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, try_divide, year

from housetide.functions.dates import period_start
from housetide.functions.keys import all_not_null
from housetide.markets.scope import filter_weekly_metro_rows
from housetide.schema import COUNTY, METRO, ONE_WEEK

CALENDAR_GRAINS = ("month", "quarter", "year")


def roll_up_by_geography(cleaned: DataFrame) -> DataFrame:
    """Aggregate yearly metro sales and prices by state, division, census region and nation.

    Rows are pre-aggregated by state, so the four grouping sets expand only the state totals.
    """
    sales_filter = "FILTER (WHERE median_sale_price > 0 AND adj_avg_homes_sold > 0)"
    levels = ("period_year", "region", "division", "state_name")
    geo_level = """
        CASE WHEN grouping(region) = 1 THEN 'nation'
             WHEN grouping(division) = 1 THEN 'region'
             WHEN grouping(state_name) = 1 THEN 'division'
             ELSE 'state' END
    """
    return (
        filter_weekly_metro_rows(cleaned, "period_begin")
        .withColumn("period_year", year("period_begin"))
        .groupBy(*levels)
        .agg(
            expr("count(*) AS row_count"),
            expr("count(median_sale_price) AS price_count"),
            expr("sum(median_sale_price) AS price_total"),
            expr(f"sum(adj_avg_homes_sold) {sales_filter} AS sales"),
            expr(
                f"sum(double(median_sale_price) * adj_avg_homes_sold) {sales_filter} AS volume"
            ),
        )
        .groupingSets([levels[:depth] for depth in range(1, len(levels) + 1)], *levels)
        .agg(
            expr(f"{geo_level} AS geo_level"),
            expr("sum(row_count) AS row_count"),
            expr(
                "try_divide(double(sum(price_total)), sum(price_count)) AS mean_price"
            ),
            expr("double(sum(sales)) AS homes_sold"),
            expr("sum(volume) / double(sum(sales)) AS weighted_price"),
        )
        .select(
            "period_year",
            "geo_level",
            *levels[1:],
            "row_count",
            "mean_price",
            "homes_sold",
            "weighted_price",
        )
    )


def roll_up_by_calendar(report: DataFrame) -> DataFrame:
    """Aggregate the weekly price report by calendar month, quarter and year for each metro.

    Each week is assigned entirely to the period containing its start date.
    """
    period_starts = {
        grain: period_start("period_begin", grain) for grain in CALENDAR_GRAINS
    }
    return (
        report.filter(all_not_null("period_begin"))
        .withColumns(period_starts)
        .unpivot(report.columns, list(period_starts), "grain", "period_start")
        .groupBy("grain", "period_start", "state_name", "region_name")
        .agg(
            count("*").alias("report_rows"),
            avg("avg_median_sale_price").alias("mean_price"),
            avg("avg_active_listings").alias("mean_listings"),
            F.sum("avg_homes_sold").alias("homes_sold"),
        )
    )


def compare_counties_to_metros(cleaned: DataFrame) -> DataFrame:
    """Compare county and metro prices and listings per state and week."""
    agg_templates = {
        "rows": "count(*) {only}",
        "price": "double(avg(median_sale_price) {only})",
        "listings": "coalesce(sum(active_listings) {only}, 0)",
    }
    aggregations = [
        expr(
            template.format(only=f"FILTER (WHERE region_type = '{region_type}')")
        ).alias(f"{region_type}_{name}")
        for name, template in agg_templates.items()
        for region_type in (COUNTY, METRO)
    ]
    return (
        cleaned.filter(
            (col("duration") == ONE_WEEK) & col("region_type").isin(COUNTY, METRO)
        )
        .filter(all_not_null("state_name", "period_begin"))
        .groupBy("state_name", "period_begin")
        .agg(*aggregations)
        .withColumn("price_factor", try_divide("county_price", "metro_price"))
    )
