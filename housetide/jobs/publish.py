"""Publish the lake as the consolidated table, partitioned by month and clustered by region name."""

import logging
from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, spark_partition_id

from housetide.functions.dates import clock_value, truncate_to_month
from housetide.jobs.ingest import find_new_rows_in_small_batch
from housetide.operators.joins import (
    find_missing_keys,
    prefilter_by_key_hash,
    semi_join,
)
from housetide.schema import FEED_COLUMNS, LAKE_KEY
from housetide.sources.lake import Lake
from housetide.sources.scratch import materialize
from housetide.sources.sizing import estimate_file_count
from housetide.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CONSOLIDATED_TABLE = "consolidated"
MONTH_COLUMN = "period_month"

# Above this partition count shuffle blocks get too small, so each task writes several files instead.
_MAX_RANGE_PARTITIONS = 20_000
# Small months share a range partition until it holds about this many rows.
_MIN_ROWS_PER_TASK = 200_000


def publish(
    lake: Lake, warehouse: Warehouse, table: str = CONSOLIDATED_TABLE
) -> DataFrame:
    """Overwrite the table with the lake's rows and return it. The lake is not modified."""
    published = warehouse.replace(
        table,
        _cluster_by_month_and_name(with_month(lake.read_as_stored())),
        MONTH_COLUMN,
    )
    log.info("Published %s as %s.%s", lake.location, warehouse.database, table)
    return published


def publish_new_rows(
    delivery: DataFrame,
    lake: Lake,
    warehouse: Warehouse,
    table: str = CONSOLIDATED_TABLE,
) -> DataFrame:
    """Add a delivery's new rows to the lake and the table, and return the newly published rows.

    Only the delivery's months are scanned for existing keys, and only partitions with new rows are
    overwritten. Overwriting instead of appending keeps each partition clustered. If the job fails
    before the overwrite, rerun it. If it fails while Spark swaps the partition directories, run
    ``publish`` to restore the table from the lake.
    """
    incoming = delivery.selectExpr(*FEED_COLUMNS)
    month_filter = _build_month_filter(_collect_months(with_month(incoming)))
    with lake.writing():
        lake.append(
            find_new_rows_in_small_batch(
                incoming, with_month(lake.read()).filter(month_filter)
            )
        )
        existing = warehouse.table(table)
        unpublished_keys = materialize(
            find_missing_keys(incoming, existing.filter(month_filter), LAKE_KEY)
        )
        new_rows = materialize(
            _fetch_rows_by_key(
                with_month(lake.read()).filter(month_filter), unpublished_keys
            )
        )
        if months := _collect_months(new_rows):
            partition_rows = existing.filter(_build_month_filter(months)).unionByName(
                new_rows
            )
            warehouse.replace_partitions(
                table, _cluster_by_month_and_name(partition_rows), MONTH_COLUMN
            )
    log.info("Rewrote %d months of %s.%s", len(months), warehouse.database, table)
    return new_rows


def read_range(
    consolidated: DataFrame,
    start: datetime,
    end: datetime,
    region_names: Collection[str],
) -> DataFrame:
    """Return rows for the given regions where ``start <= period_begin < end``.

    Spark does not derive a partition filter from ``period_begin``, so both are applied. The month
    filter prunes partitions, and clustering lets the name filter skip most remaining files.
    """
    last_day = (end - timedelta(microseconds=1)).date()
    period_begin = col("period_begin")
    return consolidated.filter(
        col(MONTH_COLUMN).between(start.date().replace(day=1), last_day)
        & (period_begin >= clock_value(start))
        & (period_begin < clock_value(end))
        & col("region_name").isin(list(region_names))
    ).drop(MONTH_COLUMN)


def with_month(df: DataFrame) -> DataFrame:
    """Add the table's partition column."""
    return df.withColumn(MONTH_COLUMN, truncate_to_month("period_begin"))


def _fetch_rows_by_key(lake_rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return lake rows with the given keys, reading only key columns from files without a match.

    A few late-arriving rows can make a delivery span every month. Joining full rows would then
    shuffle the entire lake, although the matches are usually in the few files of its last append.
    """
    file_path = col("_metadata.file_path")
    candidates = prefilter_by_key_hash(
        lake_rows.select(*LAKE_KEY, file_path), keys, LAKE_KEY
    )
    files = [
        row.file_path for row in candidates.select("file_path").distinct().collect()
    ]
    # Force a sort-merge join: stored keys compress so well that Spark would broadcast millions.
    return semi_join(
        lake_rows.filter(file_path.isin(files)), keys.hint("merge"), LAKE_KEY
    )


def _cluster_by_month_and_name(df: DataFrame) -> DataFrame:
    """Range-partition and sort so each file covers a narrow range of region names in its month.

    The input partition id is the last range key, so a region too large for one file is split
    across several, even if its rows are identical.
    """
    return (
        df.withColumn("_input", spark_partition_id())
        .repartitionByRange(
            _estimate_partition_count(df), MONTH_COLUMN, "region_name", "_input"
        )
        .drop("_input")
        .sortWithinPartitions(MONTH_COLUMN, "region_name")
    )


def _estimate_partition_count(df: DataFrame) -> int:
    """Estimate the range partition count: about one per month, or more if months exceed one file.

    Files never span months, so giving a task many months adds sorting without making files larger.
    """
    row_count, month_count = df.select(count("*"), count_distinct(MONTH_COLUMN)).first()
    min_partitions = min(month_count, row_count // _MIN_ROWS_PER_TASK)
    return min(
        max(estimate_file_count(row_count), min_partitions), _MAX_RANGE_PARTITIONS
    )


def _collect_months(df: DataFrame) -> set[date | None]:
    return {row[MONTH_COLUMN] for row in df.select(MONTH_COLUMN).distinct().collect()}


def _build_month_filter(months: set[date | None]) -> Column:
    month_filter = col(MONTH_COLUMN).isin(sorted(months - {None}))
    return month_filter | col(MONTH_COLUMN).isNull() if None in months else month_filter
