"""Affordability metrics: price tiers and sales-weighted median prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, median, year

from housetide.functions.keys import all_not_null
from housetide.markets.scope import filter_weekly_metro_rows
from housetide.operators.joins import null_safe_join
from housetide.operators.ranking import weight_below
from housetide.sources.scratch import materialize

# Precision is low enough that Spark keeps all nine decimal places when adding or doubling a weight.
_WEIGHT_TYPE = "decimal(36,9)"


def assign_price_tiers(report: DataFrame, num_tiers: int = 5) -> DataFrame:
    """Assign each metro a national tier per year based on its median weekly price.

    Tier 1 is cheapest, and metros with equal prices share a tier.
    """
    metros = materialize(
        report.filter(all_not_null("state_name", "region_name", "period_begin"))
        .filter("avg_median_sale_price > 0")
        .groupBy("state_name", "region_name", year("period_begin").alias("period_year"))
        .agg(median("avg_median_sale_price").alias("typical_price"))
    )
    counts_by_price = metros.groupBy("period_year", "typical_price").agg(
        count("*").alias("metros")
    )
    price_ranks = weight_below(
        counts_by_price, ["period_year"], "typical_price", "metros"
    )
    previous_year_window = (
        Window.partitionBy("state_name", "region_name")
        .orderBy("period_year")
        .rangeBetween(-1, -1)
    )
    return (
        null_safe_join(metros, price_ranks, ["period_year", "typical_price"])
        .selectExpr(
            *metros.columns,
            "weight_below AS cheaper_metros",
            f"int(1 + {num_tiers} * weight_below div group_weight) AS tier",
        )
        .withColumn("previous_tier", F.max("tier").over(previous_year_window))
    )


def compute_sales_weighted_medians(cleaned: DataFrame) -> DataFrame:
    """Return the lowest price where cumulative sales reach half the total, per state and year."""
    group_keys = ["state_name", "period_year"]
    sales_by_price = (
        filter_weekly_metro_rows(cleaned, "state_name", "period_begin")
        .filter("median_sale_price > 0 AND adj_avg_homes_sold > 0")
        .withColumn("period_year", year("period_begin"))
        .groupBy(*group_keys, col("median_sale_price").cast("double").alias("price"))
        .agg(
            count("*").alias("row_count"),
            F.sum("adj_avg_homes_sold").cast(_WEIGHT_TYPE).alias("sold"),
        )
    )
    reaches_half = f"2 * CAST(weight_below + sold AS {_WEIGHT_TYPE}) >= group_weight"
    return (
        weight_below(sales_by_price, group_keys, "price", "sold")
        .groupBy(*group_keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("sold").cast("double").alias("homes_sold"),
            expr(f"min(price) FILTER (WHERE {reaches_half}) AS weighted_median"),
        )
    )
