"""Ingest newly delivered keys and monitor their lateness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, when

from housetide.functions.keys import all_not_null
from housetide.jobs.ingest import find_new_rows_in_small_batch
from housetide.operators.joins import null_safe_join
from housetide.schema import DELIVERY_SCHEMA, KEY_SCHEMA, LAKE_KEY
from housetide.sources.deliveries import first_deliveries, exclude_withdrawn
from housetide.sources.lake import Lake
from housetide.sources.merge_table import MergeTable
from housetide.sources.scratch import materialize
from housetide.streaming.batches import process_available_batches

# Maximum delay, in days after the period end, for a key to count as on time or late.
ON_TIME_DAYS = 7
LATE_DAYS = 56


def append_arrivals(deliveries: DataFrame, lake: Lake) -> None:
    """Append the rows from each new key's earliest non-withdrawn delivery.

    The new files also contain ``delivered_at``, which readers using the feed schema ignore.
    Replaying a batch is a no-op because its keys already exist in the lake.
    """
    with lake.writing():
        active_df = exclude_withdrawn(deliveries, lake)
        new_keys_df = _find_new_keys(active_df, lake.read())
        new_rows_df = null_safe_join(
            active_df, new_keys_df, [*LAKE_KEY, "delivered_at"], "left_semi"
        )
        lake.append(new_rows_df.hint("rebalance"))


def load_arrivals(deliveries: DataFrame, location: str, lake: Lake) -> DataFrame:
    """Run ``append_arrivals`` on each micro-batch and return all rows appended so far."""
    process_available_batches(
        deliveries, location, lambda df, _batch_id: append_arrivals(df, lake)
    )
    lake_without_archive = Lake(lake.spark, lake.location)
    return lake_without_archive.read(DELIVERY_SCHEMA).filter(
        all_not_null("delivered_at")
    )


def monitor_lateness(
    deliveries: DataFrame, location: str, lake_rows: DataFrame
) -> DataFrame:
    """Count each delivery's new keys by lateness: on time, late or backfill.

    The table tracks each new key's earliest delivery, so keys are attributed correctly even when
    deliveries arrive out of order.
    """
    schema = f"{KEY_SCHEMA}, delivered_at timestamp_ntz"
    first_seen_table = MergeTable(
        deliveries.sparkSession, f"{location}/table", schema, LAKE_KEY
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_keys_df = materialize(_find_new_keys(batch_df, lake_rows))
        first_seen_table.merge(new_keys_df, first_deliveries, batch_id)

    valid_df = deliveries.filter(all_not_null(*LAKE_KEY))
    process_available_batches(
        valid_df.select(*LAKE_KEY, "delivered_at"), location, upsert_batch
    )
    delay_days = datediff("delivered_at", "period_end")
    lateness = when(delay_days <= ON_TIME_DAYS, "on_time").when(
        delay_days <= LATE_DAYS, "late"
    )
    return (
        first_seen_table.read()
        .groupBy("delivered_at", lateness.otherwise("backfill").alias("lateness"))
        .agg(count("*").alias("new_keys"), F.max(delay_days).alias("max_delay_days"))
    )


def _find_new_keys(df: DataFrame, lake_rows: DataFrame) -> DataFrame:
    """Return delivered keys missing from the lake, with their earliest delivery time."""
    return find_new_rows_in_small_batch(first_deliveries(df), lake_rows)
