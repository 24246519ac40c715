"""Batch and streaming I/O for typed deliveries, stored as one Parquet folder per delivery."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from housetide.functions.dates import clock_value
from housetide.schema import DELIVERY_SCHEMA, LAKE_KEY
from housetide.sources.lake import Lake
from housetide.sources.scratch import write_table
from housetide.sources.storage import Storage

log = logging.getLogger(__name__)

_DELIVERY_FOLDER = "delivery"
# Hidden lake folder with one empty marker file per withdrawn delivery, named by its timestamp.
_WITHDRAWN_FOLDER = "_withdrawn"
_PATH_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S.%f"


def get_latest_delivery(deliveries: DataFrame) -> DataFrame:
    """Return the rows with the latest ``delivered_at``."""
    return deliveries.filter(col("delivered_at") == _max_delivered_at(deliveries))


def get_earlier_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the rows of all deliveries except the latest."""
    return deliveries.filter(col("delivered_at") < _max_delivered_at(deliveries))


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the earliest ``delivered_at`` for each lake key."""
    return deliveries.groupBy(*LAKE_KEY).agg(
        F.min("delivered_at").alias("delivered_at")
    )


def mark_withdrawn(lake: Lake, delivered_at: datetime) -> None:
    """Mark a delivery as withdrawn so that it is not loaded into the lake again."""
    storage = Storage(lake.spark, lake.location)
    marker_path = (
        f"{lake.location}/{_WITHDRAWN_FOLDER}/{delivered_at:{_PATH_TIMESTAMP_FORMAT}}"
    )
    if not storage.exists(marker_path):
        storage.write_text(marker_path)


def list_withdrawn_timestamps(lake: Lake) -> list[datetime]:
    """Return the ``delivered_at`` of each delivery withdrawn from the lake."""
    markers = Storage(lake.spark, lake.location).glob(
        f"{lake.location}/{_WITHDRAWN_FOLDER}/[0-9]*"
    )
    return [
        datetime.strptime(marker.name, _PATH_TIMESTAMP_FORMAT) for marker in markers
    ]


def exclude_withdrawn(deliveries: DataFrame, lake: Lake) -> DataFrame:
    """Filter out deliveries that were withdrawn from the lake."""
    timestamps = list(map(clock_value, list_withdrawn_timestamps(lake)))
    return (
        deliveries.filter(~col("delivered_at").isin(timestamps))
        if timestamps
        else deliveries
    )


def land_deliveries(deliveries: DataFrame, landing_dir: str) -> None:
    """Write each delivery to its own partition folder under ``landing_dir``.

    Deliveries are staged in a hidden folder and moved into place oldest first, so readers never
    see a partial one. If a partition already exists, only its missing rows are appended, which
    makes the call idempotent and lets a delivery arrive in several parts.
    """
    spark = deliveries.sparkSession
    storage = Storage(spark, landing_dir)
    staging = storage.new_path(f"{landing_dir}/_incoming-")
    by_delivery = deliveries.withColumn(_DELIVERY_FOLDER, col("delivered_at"))
    by_delivery.write.parquet(staging.path, partitionBy=_DELIVERY_FOLDER)
    for index, folder in enumerate(
        storage.glob(f"{staging.path}/{_DELIVERY_FOLDER}=*")
    ):
        target = f"{landing_dir}/{folder.name}"
        if not storage.exists(target):
            storage.move(folder.path, target)
            continue
        staged, existing = map(
            spark.read.schema(deliveries.schema).parquet, (folder.path, target)
        )
        new_rows_path = f"{staging.path}/further-{index}"
        if row_count := write_table(staged.exceptAll(existing), new_rows_path).count():
            log.warning(
                "Adding %d rows to %s, which has landed before", row_count, target
            )
            for file in storage.glob(f"{new_rows_path}/part-*"):
                storage.move(file.path, f"{target}/{file.name}")
    staging.discard()


def read_deliveries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all deliveries under a landing folder."""
    return spark.read.schema(DELIVERY_SCHEMA).parquet(
        landing_dir, recursiveFileLookup=True
    )


def stream_deliveries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream files as they arrive under a landing folder, using the delivery schema."""
    return spark.readStream.schema(DELIVERY_SCHEMA).parquet(
        landing_dir, recursiveFileLookup=True
    )


def _max_delivered_at(deliveries: DataFrame) -> Column:
    return deliveries.select(F.max("delivered_at")).scalar()
