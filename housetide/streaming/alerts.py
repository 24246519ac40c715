"""Alerts for prices revised after publication."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from housetide.history.revisions import (
    get_delivered_prices,
    get_latest_prices,
    get_successive_prices,
)
from housetide.schema import KEY_SCHEMA, LAKE_KEY
from housetide.sources.merge_table import MergeTable
from housetide.sources.scratch import materialize
from housetide.sources.storage import Storage
from housetide.streaming.batches import process_available_batches

ALERT_THRESHOLD_PERCENT = 2

_PRICE_SCHEMA = f"{KEY_SCHEMA}, delivered_at timestamp_ntz, price double"
_ALERT_SCHEMA = (
    f"{KEY_SCHEMA}, delivered_at timestamp_ntz, previous_at timestamp_ntz, "
    "price double, previous_price double, price_factor double"
)


def raise_revision_alerts(
    deliveries: DataFrame, location: str, percent: float = ALERT_THRESHOLD_PERCENT
) -> DataFrame:
    """Append an alert when a key's price changes by more than ``percent``; return all alerts.

    Deliveries must arrive complete and in chronological order. Each batch's alerts are committed
    atomically to their own directory before its prices are stored, so replaying a batch neither
    loses nor duplicates alerts.
    """
    spark = deliveries.sparkSession
    prices_table = MergeTable(spark, f"{location}/prices", _PRICE_SCHEMA, LAKE_KEY)
    alerts_dir = f"{location}/alerts"
    storage = Storage(spark, alerts_dir)
    storage.make_folder(alerts_dir)
    exceeds_threshold = expr("abs(price - previous_price)") * (100 / percent) > col(
        "previous_price"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if prices_table.has_applied(batch_id):
            return
        stored_df = materialize(
            prices_table.read(materialize(batch_df.select(*LAKE_KEY).distinct()))
        )
        combined_df = stored_df.unionByName(batch_df)
        batch_dir = f"{alerts_dir}/batch={batch_id}"
        if not storage.exists(batch_dir):
            staging_dir = storage.new_path(f"{alerts_dir}/_draft-").path
            get_successive_prices(combined_df).filter(exceeds_threshold).write.parquet(
                staging_dir
            )
            storage.move(staging_dir, batch_dir)
        prices_table.exchange(stored_df, get_latest_prices(combined_df), batch_id)

    process_available_batches(get_delivered_prices(deliveries), location, process_batch)
    return spark.read.schema(_ALERT_SCHEMA).parquet(
        alerts_dir, recursiveFileLookup=True
    )
