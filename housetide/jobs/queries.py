"""Queries that run each batch job once on a directory of input tables.

Input tables are read-only. Jobs write their output to new locations in the shared directory.
"""

from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from housetide.jobs.build import build, load_states
from housetide.jobs.compaction import compact
from housetide.jobs.ingest import ingest
from housetide.jobs.live_report import LiveReport
from housetide.jobs.publish import (
    CONSOLIDATED_TABLE,
    MONTH_COLUMN,
    publish,
    publish_new_rows,
    read_range,
    with_month,
)
from housetide.jobs.refresh import LAKE, refresh
from housetide.jobs.upsert import open_revised_table, get_rows_as_of, upsert
from housetide.jobs.withdrawal import withdraw
from housetide.operators.relations import count_rows_by_relation, union_with_label
from housetide.plans import marts
from housetide.plans.reports import PRICE_METRICS, price_report
from housetide.plans.star import build_star_from_feed
from housetide.schema import DELIVERY_SCHEMA, FEED_COLUMNS
from housetide.sources.deliveries import get_latest_delivery
from housetide.sources.inputs import Inputs
from housetide.sources.lake import Lake
from housetide.sources.scratch import materialize, new_run_folder
from housetide.sources.snapshot import read_snapshot
from housetide.sources.warehouse import Warehouse
from housetide.streaming.arrivals import append_arrivals

# The minimum number of files produced by six months of weekly appends.
_NUM_SMALL_FILES = 26


def scan_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshot's gzip files with the feed schema, parsing malformed values as null."""
    return read_snapshot(spark, Inputs(spark, data_dir).snapshot_files()).rows()


def load_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the state lookup table from a CSV file and return it."""
    return load_states(
        Inputs(spark, data_dir).states_file(), Warehouse.for_one_run(spark)
    )


def ingest_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full snapshot into a new lake and summarize it by region type and duration."""
    lake = Lake(spark, new_run_folder(spark, "lake"))
    ingest(Inputs(spark, data_dir).snapshot_files(), lake)
    return (
        lake.read()
        .groupBy("region_type", "duration")
        .agg(
            count("*").alias("row_count"),
            count_distinct("region_id").alias("region_count"),
            F.min("period_begin").alias("first_begin"),
            F.max("period_end").alias("last_end"),
            F.sum("active_listings").alias("listings_total"),
        )
    )


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the snapshot and return the appended rows. Keys containing a null always load."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.growable_lake()
    result = ingest(inputs.snapshot_files(), lake, match_null_keys=False)
    return lake.read_append(result.append)


def publish_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full lake and return the consolidated table."""
    return publish(
        Inputs(spark, data_dir).growable_lake(), Warehouse.for_one_run(spark)
    )


def read_consolidated_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 10, 15),
    end: datetime = datetime(2026, 1, 15),
    region_names: Collection[str] = ("Velmora Bay, BA metro area",),
) -> DataFrame:
    """Publish the lake, then read the given regions and time range with partition pruning."""
    return read_range(publish_partitioned(spark, data_dir), start, end, region_names)


def publish_changed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly row counts before and after publishing the latest delivery's new rows."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.growable_lake()
    warehouse = Warehouse.for_one_run(spark)
    publish(lake, warehouse)
    new_rows = publish_new_rows(
        get_latest_delivery(inputs.deliveries()), lake, warehouse
    )
    consolidated = warehouse.table(CONSOLIDATED_TABLE)
    counts = _count_rows_per_month(
        {
            "rows_before": inputs.lake(),
            "rows_added": new_rows,
            "rows_after": consolidated,
        }
    )
    return counts.withColumn("changed", col("rows_added") > 0)


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models and return the materialization type and row count of each."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.for_one_run(spark)
    warehouse.register(CONSOLIDATED_TABLE, inputs.location("market_lake"))
    is_view = col("relation").isin(marts.STAGED_VIEW, marts.CLEANED_VIEW)
    return count_rows_by_relation(build(warehouse, inputs.states_file())).select(
        "relation",
        when(is_view, "view").otherwise("table").alias("kept_as"),
        "row_count",
    )


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full weekly refresh on the snapshot and return the stored weekly price report."""
    inputs = Inputs(spark, data_dir)
    outputs = refresh(
        inputs.snapshot_files(),
        inputs.growable_lake(),
        Warehouse.for_one_run(spark),
        inputs.states_file(),
        match_null_keys=False,
    )
    return outputs[marts.PRICE_REPORT]


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a weekly refresh after ingest, retry it, and return row counts of the stored outputs."""
    inputs = Inputs(spark, data_dir)
    snapshot_path = inputs.snapshot_files()
    states_csv = inputs.states_file()
    lake = inputs.growable_lake()
    warehouse = Warehouse.for_one_run(spark)
    refresh(snapshot_path, lake, warehouse, states_csv, stop_after="ingest")
    reopened_lake = Lake(spark, lake.location, lake.archive)
    outputs = refresh(snapshot_path, reopened_lake, warehouse, states_csv)
    return count_rows_by_relation(
        {name: outputs[name] for name in (LAKE, CONSOLIDATED_TABLE, *marts.MARTS)}
    )


def refresh_report_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored weekly price report after incrementally applying the latest delivery."""
    inputs = Inputs(spark, data_dir)
    live_report = LiveReport(
        inputs.growable_lake(), inputs.states(), new_run_folder(spark, "report")
    )
    live_report.rebuild()
    live_report.apply(get_latest_delivery(inputs.deliveries()))
    return live_report.report.read()


def upsert_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake's rows after upserting all deliveries by key."""
    inputs = Inputs(spark, data_dir)
    table = open_revised_table(spark, new_run_folder(spark, "revised"), inputs.lake())
    return upsert(table, inputs.deliveries(), new_run_folder(spark, "quarantine"))


def report_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2026, 3, 5)
) -> DataFrame:
    """Return the point-in-time weekly price report, using only revisions known at ``as_of``."""
    inputs = Inputs(spark, data_dir)
    feed = materialize(get_rows_as_of(inputs.lake(), inputs.deliveries(), as_of))
    return price_report(build_star_from_feed(feed, inputs.states(), PRICE_METRICS))


def rollback_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries, roll back the second, and return the lake with ``delivered_at``."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.growable_lake()
    deliveries = inputs.deliveries()
    append_arrivals(deliveries, lake)
    delivery_times = (
        deliveries.select("delivered_at").distinct().orderBy("delivered_at")
    )
    if second_delivery := delivery_times.offset(1).first():
        withdraw(
            lake,
            deliveries,
            second_delivery.delivered_at,
            new_run_folder(spark, "quarantine"),
        )
    return lake.read(DELIVERY_SCHEMA).select(*FEED_COLUMNS, "delivered_at")


def compact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly row counts before and after compacting a lake of many small files."""
    lake_rows = Inputs(spark, data_dir).lake()
    lake = Lake(spark, new_run_folder(spark, "lake"))
    lake_rows.write.option(
        "maxRecordsPerFile", lake_rows.count() // _NUM_SMALL_FILES + 1
    ).parquet(lake.location)
    compacted = Lake(spark, new_run_folder(spark, "compacted"))
    compact(lake, compacted)
    counts = _count_rows_per_month(
        {"rows_before": lake_rows, "rows_after": compacted.read()}
    )
    return counts.withColumn("rows_removed", col("rows_before") - col("rows_after"))


def _count_rows_per_month(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per month, with a row count column for each relation."""
    months = union_with_label(
        {name: with_month(df).select(MONTH_COLUMN) for name, df in relations.items()}
    )
    return months.groupBy(MONTH_COLUMN).agg(
        *(count_if(col("relation") == name).alias(name) for name in relations)
    )
