"""Upsert the publisher's revisions into a copy of the lake."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from housetide.functions.dates import clock_value
from housetide.functions.keys import all_not_null
from housetide.operators.joins import null_safe_join, anti_join
from housetide.schema import FEED_SCHEMA, LAKE_KEY
from housetide.sources.deliveries import land_deliveries
from housetide.sources.merge_table import MergeTable

REVISED_SCHEMA = f"{FEED_SCHEMA}, delivered_at timestamp_ntz"


def open_revised_table(
    spark: SparkSession, location: str, lake_rows: DataFrame
) -> MergeTable:
    """Open the table at ``location``, initializing it from ``lake_rows`` if it does not exist."""
    table = MergeTable(spark, location, REVISED_SCHEMA, LAKE_KEY)
    if not table.exists():
        table.replace(_with_null_delivered_at(lake_rows))
    return table


def upsert(table: MergeTable, deliveries: DataFrame, quarantine_path: str) -> DataFrame:
    """Upsert the deduplicated rows of each key's latest delivery and return the updated table.

    Rows with a null key column cannot be matched and are written to ``quarantine_path``, one
    directory per delivery. The latest delivery takes precedence regardless of call order, so any
    number of deliveries can be merged in one pass and the merge is idempotent.
    """
    has_key = all_not_null(*LAKE_KEY)
    land_deliveries(deliveries.filter(~has_key), quarantine_path)
    table.merge(deliveries.filter(has_key), _get_latest_rows)
    return table.read()


def get_rows_as_of(
    lake_rows: DataFrame, deliveries: DataFrame, as_of: datetime
) -> DataFrame:
    """Return a point-in-time snapshot with all deliveries up to ``as_of`` merged in.

    A lake row counts as issued once its period bounds and ``last_updated`` have passed, ignoring
    nulls. Lake rows revised after ``as_of`` are excluded, because the lake does not store their
    earlier versions.
    """
    issued_at = greatest("period_begin", "period_end", "last_updated")
    issued = lake_rows.filter(issued_at.isNull() | (issued_at <= clock_value(as_of)))
    delivered = deliveries.filter(col("delivered_at") <= clock_value(as_of))
    return _get_latest_rows(
        _with_null_delivered_at(issued).unionByName(
            delivered.filter(all_not_null(*LAKE_KEY))
        )
    )


def _with_null_delivered_at(lake_rows: DataFrame) -> DataFrame:
    return lake_rows.withColumn("delivered_at", lit(None).cast("timestamp_ntz"))


def _get_latest_rows(rows: DataFrame) -> DataFrame:
    delivered = rows.filter("delivered_at IS NOT NULL")
    latest = delivered.groupBy(*LAKE_KEY).agg(
        F.max("delivered_at").alias("delivered_at")
    )
    current = null_safe_join(
        delivered, latest, [*LAKE_KEY, "delivered_at"], "left_semi"
    ).distinct()
    never_revised = anti_join(rows.filter("delivered_at IS NULL"), latest, LAKE_KEY)
    return never_revised.unionByName(current)
