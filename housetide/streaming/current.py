"""Maintain current-state tables for the feed, regardless of row arrival order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide

from housetide.functions.keys import all_not_null
from housetide.functions.names import state_code
from housetide.functions.numbers import finite_or_null
from housetide.markets.scope import filter_weekly_metro_rows
from housetide.plans.cleaning import (
    DEDUP_KEY,
    prepare_dedup_candidates,
    survivors,
    with_state,
)
from housetide.plans.staging import with_exact_types
from housetide.schema import CLEANED_TYPES, KEY_SCHEMA, LAKE_KEY, to_ddl
from housetide.sources.merge_table import MergeTable
from housetide.sources.scratch import materialize
from housetide.streaming.batches import process_available_batches

_FIGURES_SCHEMA = (
    f"{KEY_SCHEMA}, price double, listings bigint, "
    "first_delivered_at timestamp_ntz, last_delivered_at timestamp_ntz"
)
_CONTRIBUTION_SCHEMA = (
    "region_id bigint, period_begin timestamp_ntz, state_name string, delivered_at timestamp_ntz, "
    "row_count bigint, listings_total bigint, price_total double, price_count bigint"
)
_STATE_WEEK_SCHEMA = (
    "state_name string, period_begin timestamp_ntz, "
    "row_count bigint, region_count bigint, listings_total bigint, mean_price double"
)
_TOTAL_COLUMNS = ("row_count", "listings_total", "price_total", "price_count")


def maintain_latest_figures(deliveries: DataFrame, location: str) -> DataFrame:
    """Upsert the maximum price and listing count from each key's latest delivery."""
    figures = deliveries.filter(all_not_null(*LAKE_KEY)).select(
        *LAKE_KEY,
        finite_or_null("median_sale_price").alias("price"),
        col("active_listings").cast("bigint").alias("listings"),
        col("delivered_at").alias("first_delivered_at"),
        col("delivered_at").alias("last_delivered_at"),
    )
    table = MergeTable(
        deliveries.sparkSession, f"{location}/table", _FIGURES_SCHEMA, LAKE_KEY
    )
    process_available_batches(
        figures,
        location,
        lambda df, batch_id: table.merge(df, _get_latest_figures, batch_id),
    )
    return table.read()


def maintain_cleaned(
    deliveries: DataFrame, location: str, states: DataFrame
) -> DataFrame:
    """Update the cleaned table incrementally, keeping the top-ranked row per deduplication key."""
    spark = deliveries.sparkSession
    table = MergeTable(spark, f"{location}/table", to_ddl(CLEANED_TYPES), DEDUP_KEY)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            with_exact_types(prepare_dedup_candidates(batch_df, states)),
            survivors,
            batch_id,
        )

    process_available_batches(deliveries, location, upsert_batch)
    return table.read()


def maintain_state_weeks(
    deliveries: DataFrame, location: str, states: DataFrame
) -> DataFrame:
    """Maintain weekly state aggregates using only the latest delivery for each metro and week.

    Each metro's partial sums are stored in a separate table so later deliveries can replace them.
    """
    spark = deliveries.sparkSession
    metro_week_key = ("region_id", "period_begin")
    state_week_key = ("state_name", "period_begin")
    metro_table = MergeTable(
        spark, f"{location}/contributions", _CONTRIBUTION_SCHEMA, metro_week_key
    )
    state_table = MergeTable(
        spark, f"{location}/table", _STATE_WEEK_SCHEMA, state_week_key
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        metro_table.merge(batch_df, _get_latest_contributions, batch_id)
        weeks_df = materialize(batch_df.select("period_begin").distinct())
        state_table.exchange(
            state_table.read(weeks_df),
            _aggregate_by_state_week(metro_table.read(weeks_df)),
        )

    process_available_batches(
        _compute_contributions(deliveries, states), location, upsert_batch
    )
    return state_table.read()


def _get_latest_figures(figures: DataFrame) -> DataFrame:
    return figures.groupBy(*LAKE_KEY).agg(
        expr("max(struct(last_delivered_at, price)).price AS price"),
        expr("max(struct(last_delivered_at, listings)).listings AS listings"),
        F.min("first_delivered_at").alias("first_delivered_at"),
        F.max("last_delivered_at").alias("last_delivered_at"),
    )


def _compute_contributions(deliveries: DataFrame, states: DataFrame) -> DataFrame:
    metro_df = filter_weekly_metro_rows(
        deliveries, "region_id", "period_begin", "active_listings"
    ).withColumns(
        {
            "state_code": state_code("region_name"),
            "price": finite_or_null("median_sale_price"),
        }
    )
    return (
        with_state(metro_df, states)
        .filter(all_not_null("state_name"))
        .selectExpr(
            "region_id",
            "period_begin",
            "state_name",
            "delivered_at",
            "1L AS row_count",
            "bigint(active_listings) AS listings_total",
            "price AS price_total",
            "bigint(price IS NOT NULL) AS price_count",
        )
    )


def _get_latest_contributions(contributions: DataFrame) -> DataFrame:
    max_delivered_at = F.max("delivered_at").over(
        Window.partitionBy("region_id", "period_begin")
    )
    return (
        contributions.groupBy("region_id", "period_begin", "state_name", "delivered_at")
        .agg(*(F.sum(column).alias(column) for column in _TOTAL_COLUMNS))
        .withColumn("latest", max_delivered_at)
        .filter("delivered_at = latest")
        .drop("latest")
    )


def _aggregate_by_state_week(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("state_name", "period_begin").agg(
        F.sum("row_count").alias("row_count"),
        count("*").alias("region_count"),
        F.sum("listings_total").alias("listings_total"),
        try_divide(F.sum("price_total"), F.sum("price_count")).alias("mean_price"),
    )
