"""Roll back a bad delivery from the lake."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from housetide.functions.dates import clock_value
from housetide.operators.joins import null_safe_join, semi_join
from housetide.schema import DELIVERY_SCHEMA, LAKE_KEY
from housetide.sources.deliveries import (
    first_deliveries,
    land_deliveries,
    mark_withdrawn,
    exclude_withdrawn,
)
from housetide.sources.lake import Lake

log = logging.getLogger(__name__)


def withdraw(
    lake: Lake, deliveries: DataFrame, delivered_at: datetime, quarantine_path: str
) -> None:
    """Roll back the delivery identified by ``delivered_at``.

    The rows it appended are copied to ``quarantine_path``. Each affected key is backfilled with all
    its rows from the next retained delivery in ``deliveries`` that contains it, or deleted if there
    is none. Only files containing withdrawn rows are rewritten. The withdrawal is recorded in the
    lake so that neither a stream replay nor another withdrawal can restore the delivery.

    Every step is idempotent: an interrupted run can be retried, and rerunning a completed one is a
    no-op. Only rows with ``delivered_at`` set are matched, such as those from ``append_arrivals``.
    """
    delivery_ts = clock_value(delivered_at)
    is_withdrawn = col("delivered_at").eqNullSafe(delivery_ts)
    with lake.writing():
        files = lake.files_with(is_withdrawn, DELIVERY_SCHEMA)
        mark_withdrawn(lake, delivered_at)
        if not files:
            log.warning("%s holds no rows delivered at %s", lake.location, delivered_at)
            return
        df = lake.read_files(files, DELIVERY_SCHEMA)
        withdrawn = df.filter(is_withdrawn)
        land_deliveries(withdrawn, quarantine_path)

        later_deliveries = exclude_withdrawn(deliveries, lake).filter(
            col("delivered_at") > delivery_ts
        )
        next_deliveries = semi_join(
            first_deliveries(later_deliveries), withdrawn, LAKE_KEY
        )
        backfill = null_safe_join(
            later_deliveries, next_deliveries, [*LAKE_KEY, "delivered_at"], "left_semi"
        )
        repaired = df.filter(~is_withdrawn).union(backfill.select(*df.columns))
        lake.append(repaired.hint("rebalance"), replacing=files)
