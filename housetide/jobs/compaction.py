"""The compaction job: rewrite a lake's small files into fewer, larger ones."""

from pyspark.sql.functions import expr, xxhash64

from housetide.schema import DELIVERY_SCHEMA, FEED_COLUMNS
from housetide.sources.deliveries import mark_withdrawn, list_withdrawn_timestamps
from housetide.sources.lake import Append, Lake
from housetide.sources.sizing import estimate_file_count


def compact(lake: Lake, target: Lake) -> Append:
    """Copy the lake to an empty target in standard-sized files, dropping exact duplicates.

    The source lake is never modified, so readers can use it until they switch to the target. Each
    file holds a sorted range of periods and regions, so period filters can skip files.

    Withdrawals are preserved, and deliveries can still be withdrawn: each row keeps the earliest
    ``delivered_at`` among its duplicates, or null if any of them has no delivery timestamp.
    """
    with lake.writing(), target.writing():
        if not target.is_empty():
            raise FileExistsError(f"{target.location} already holds a lake")
        for delivered_at in list_withdrawn_timestamps(lake):
            mark_withdrawn(target, delivered_at)
        lake_rows = lake.read(DELIVERY_SCHEMA)
        delivered_at_sql = "IF(every(delivered_at IS NOT NULL), min(delivered_at), NULL) AS delivered_at"
        deduplicated = lake_rows.groupBy(*FEED_COLUMNS).agg(expr(delivered_at_sql))
        # The hash acts as a salt, so a skewed (period, region) pair can span several files.
        range_keys = ("period_begin", "region_id", xxhash64(*FEED_COLUMNS))
        partitioned = deduplicated.repartitionByRange(
            estimate_file_count(lake_rows.count()), *range_keys
        )
        return target.append(partitioned.sortWithinPartitions(*range_keys[:2]))
