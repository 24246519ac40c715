"""Tests for batch job output, preservation of existing data and failure recovery."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import col, substring_index

from housetide.jobs import steps
from housetide.jobs.build import build
from housetide.jobs.compaction import compact
from housetide.jobs.ingest import ingest
from housetide.jobs.publish import (
    CONSOLIDATED_TABLE,
    publish,
    publish_new_rows,
    read_range,
)
from housetide.jobs.refresh import refresh
from housetide.jobs.upsert import open_revised_table, get_rows_as_of, upsert
from housetide.plans import marts
from housetide.sources import sizing
from housetide.sources.lake import Lake, UnreadableLakeError
from housetide.sources.lock import LocationBusyError
from housetide.sources.storage import Storage
from housetide.sources.warehouse import Warehouse
from tests.support import (
    FEED_SCHEMA,
    SimulatedCrash,
    crash_on_call,
    data_files,
    delivered,
    deliveries,
    delivery_time,
    feed,
    feed_row,
    create_lake,
    settings,
    values,
    write_snapshot,
)


@pytest.fixture
def warehouse(spark):
    return Warehouse.for_one_run(spark)


def table_folder(warehouse):
    return Path(warehouse.location.removeprefix("file:")) / CONSOLIDATED_TABLE


def test_ingest_appends_all_rows_for_new_keys_and_ignores_revisions(spark, tmp_path):
    lake = create_lake(spark, tmp_path, [feed_row(5, price=1.0)])
    files_before = data_files(lake.location)
    rows = [
        feed_row(5, price=2.0),
        feed_row(-200, price=3.0),
        *[feed_row(6, price=4.0)] * 2,
    ]
    result = ingest(write_snapshot(tmp_path / "week.gz", rows), lake)
    assert (result.rows_read, result.append.row_count) == (4, 3)
    assert values(lake.read(), "median_sale_price") == [(1,), (3,), (4,), (4,)]
    assert files_before.items() < data_files(lake.location).items()


def test_ingest_is_idempotent_unless_null_key_matching_is_disabled(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    snapshot = write_snapshot(
        tmp_path / "week.gz", [feed_row(), feed_row(region_id=None)]
    )
    assert ingest(snapshot, lake).append.row_count == 2
    paths_before = set(Path(lake.location).iterdir())
    assert ingest(snapshot, lake).append.row_count == 0
    assert set(Path(lake.location).iterdir()) == paths_before
    assert ingest(snapshot, lake, match_null_keys=False).append.row_count == 1


@pytest.mark.parametrize("new_count, files", [(32, sizing.MIN_FILES), (60, 12)])
def test_append_file_count_depends_on_new_row_count(
    spark, tmp_path, monkeypatch, new_count, files
):
    monkeypatch.setattr(sizing, "ROWS_PER_FILE", 5)
    history = [feed_row(week) for week in range(300)]
    lake = create_lake(spark, tmp_path, history[new_count:])
    result = ingest(write_snapshot(tmp_path / "week.gz", history), lake)
    assert result.append.row_count == new_count
    assert len(lake.read_append(result.append).inputFiles()) == files


@pytest.mark.parametrize("column", ["period_end", "region_id", "duration"])
def test_ingest_fails_if_any_lake_file_is_missing_key_column(spark, tmp_path, column):
    lake = create_lake(spark, tmp_path, [feed_row(0)])
    missing_key_table = pa.Table.from_pylist([feed_row(1)], FEED_SCHEMA).drop_columns(
        column
    )
    pq.write_table(missing_key_table, f"{lake.location}/zz-last.parquet")
    with pytest.raises(UnreadableLakeError, match="zz-last"):
        ingest(write_snapshot(tmp_path / "week.gz", [feed_row(1)]), lake)


def test_unreadable_lake_is_not_treated_as_initial_load(spark, tmp_path):
    snapshot = write_snapshot(tmp_path / "week.gz", [feed_row()])
    spark.range(1).write.parquet(str(tmp_path / "other"))
    with pytest.raises(UnreadableLakeError):
        ingest(snapshot, Lake(spark, str(tmp_path / "other")))

    # Simulate a corrupt Parquet file.
    (tmp_path / "corrupt").mkdir()
    (tmp_path / "corrupt" / "part-0.parquet").write_text("not Parquet")
    with pytest.raises(Py4JJavaError, match="footer"):
        ingest(snapshot, Lake(spark, str(tmp_path / "corrupt")))


def test_supports_lake_with_uppercase_columns_and_legacy_types(
    spark, tmp_path, warehouse
):
    legacy_types = {
        "period_begin": "timestamp",
        "period_end": "timestamp",
        "region_id": "int",
    }
    lake = Lake(spark, str(tmp_path / "lake"))
    with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        df = feed(spark, [feed_row(0)])
        df = df.withColumns(
            {
                name: col(name).cast(data_type)
                for name, data_type in legacy_types.items()
            }
        )
        df.toDF(*map(str.upper, df.columns)).write.parquet(lake.location)
    rows = [feed_row(0), feed_row(1, region_id=2**40)]
    assert (
        ingest(write_snapshot(tmp_path / "week.gz", rows), lake).append.row_count == 1
    )
    assert values(publish(lake, warehouse).drop("period_month")) == values(
        feed(spark, rows)
    )


def test_publish_drops_partitions_missing_from_lake(spark, tmp_path, warehouse):
    publish(create_lake(spark, tmp_path / "old", [feed_row(-30)]), warehouse)
    lake = create_lake(
        spark, tmp_path / "new", [feed_row(0), feed_row(period_begin=None)]
    )
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        assert values(publish(lake, warehouse).drop("period_month")) == values(
            lake.read()
        )


def test_published_files_are_range_partitioned_by_region_name(
    spark, tmp_path, warehouse
):
    rows = [feed_row(region_name=f"Town {i * 37 % 200:03}, TX") for i in range(200)]
    publish(create_lake(spark, tmp_path, rows), warehouse)
    file_dfs = [
        spark.read.parquet(str(file)) for file in data_files(table_folder(warehouse))
    ]
    names_by_file = sorted([row.region_name for row in df.collect()] for df in file_dfs)
    assert len(names_by_file) > 1
    assert sum(names_by_file, []) == sorted(row["region_name"] for row in rows)


def test_publish_task_count_matches_month_count(spark, tmp_path, warehouse):
    num_months, rows_per_month = 12, 200_000
    regions_df = spark.range(num_months * rows_per_month).selectExpr(
        f"make_timestamp_ntz(2024, id % {num_months} + 1, 1, 0, 0, 0) AS period_begin",
        "concat('Town ', id % 997, ', TX') AS region_name",
    )
    lake = Lake(spark, str(tmp_path / "lake"))
    regions_df.unionByName(feed(spark, []), allowMissingColumns=True).write.parquet(
        lake.location
    )
    task_id = substring_index("_metadata.file_name", "-", 2)
    task_row_counts = values(publish(lake, warehouse).groupBy(task_id).count(), "count")
    assert len(task_row_counts) == num_months
    assert sum(count for (count,) in task_row_counts) == num_months * rows_per_month


def test_truncated_snapshot_fails_ingest_without_writing(spark, tmp_path):
    # Simulate an interrupted download.
    snapshot = Path(write_snapshot(tmp_path / "week.gz", map(feed_row, range(500))))
    snapshot.write_bytes(snapshot.read_bytes()[:-200])
    lake = Lake(spark, str(tmp_path / "lake"))
    with settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}):
        with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
            ingest(str(snapshot), lake)
    assert lake.is_empty()


def test_read_range_prunes_month_partitions(spark, tmp_path, warehouse):
    lake = create_lake(spark, tmp_path, [feed_row(week, week) for week in range(12)])
    published_df = publish(lake, warehouse)
    for file in data_files(table_folder(warehouse)):
        if "2024-02-01" not in str(file):
            file.write_text("corrupted on purpose, so that opening it fails")
    result_df = read_range(
        published_df,
        datetime(2024, 2, 12),
        datetime(2024, 3, 1),
        ["Alder, TX metro area"],
    )
    assert values(result_df, "median_sale_price") == [(6,), (7,), (8,)]


def test_incremental_publish_rewrites_only_partitions_with_new_rows(
    spark, tmp_path, warehouse
):
    existing_rows = [feed_row(0), feed_row(5), feed_row(0, period_begin=None)]
    lake = create_lake(spark, tmp_path, existing_rows)
    publish(lake, warehouse)
    files_before = data_files(table_folder(warehouse))
    delivery_df = feed(
        spark, [feed_row(0), feed_row(6), feed_row(20), feed_row(1, period_begin=None)]
    )

    assert publish_new_rows(delivery_df, lake, warehouse).count() == 3
    files_after = data_files(table_folder(warehouse))
    unchanged_partitions = {
        file.parent.name for file, _ in files_before.items() & files_after.items()
    }
    assert unchanged_partitions == {"period_month=2024-01-01"}
    assert warehouse.table(CONSOLIDATED_TABLE).count() == 6

    assert publish_new_rows(delivery_df, lake, warehouse).count() == 0
    assert data_files(table_folder(warehouse)) == files_after
    assert publish(lake, warehouse).count() == 6


def test_retry_publishes_rows_already_appended_to_lake(spark, tmp_path, warehouse):
    lake = create_lake(spark, tmp_path, [feed_row(0)])
    delivery_df = feed(spark, [feed_row(1)] * 2)
    publish(lake, warehouse)
    with crash_on_call(Warehouse, "replace_partitions"), pytest.raises(SimulatedCrash):
        publish_new_rows(delivery_df, lake, warehouse)
    publish_new_rows(delivery_df, lake, warehouse)
    assert lake.read().count() == warehouse.table(CONSOLIDATED_TABLE).count() == 3


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_reads_only_key_columns_from_lake_files_without_new_rows(
    spark, tmp_path, warehouse, broadcast_limit
):
    lake_dir = tmp_path / "weekly lake"
    lake_dir.mkdir()
    history = pa.Table.from_pylist([feed_row(0, 1.0)], FEED_SCHEMA)
    pq.write_table(history, lake_dir / "history.parquet")
    lake = Lake(spark, str(lake_dir))
    publish(lake, warehouse)
    # Give the price column an incompatible type so that any read of it fails.
    price_index = FEED_SCHEMA.get_field_index("median_sale_price")
    invalid_table = history.set_column(
        price_index, "median_sale_price", pa.array(["no number"])
    )
    pq.write_table(invalid_table, lake_dir / "history.parquet")

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        publish_new_rows(
            feed(spark, [feed_row(0, 2.0), feed_row(1, 3.0)]), lake, warehouse
        )
    assert values(warehouse.table(CONSOLIDATED_TABLE), "median_sale_price") == [
        (1,),
        (3,),
    ]


def test_incremental_publish_adds_only_unpublished_rows_for_delivered_keys(
    spark, tmp_path, warehouse
):
    publish(create_lake(spark, tmp_path / "old", [feed_row(0, 1.0)]), warehouse)
    unpublished_rows = [feed_row(1, 2.0), *[feed_row(2, 3.0, region_id=None)] * 2]
    lake = create_lake(spark, tmp_path / "new", [feed_row(0, 1.0), *unpublished_rows])
    delivery_rows = [
        feed_row(0, 4.0),
        feed_row(2, 5.0, region_id=None),
        feed_row(3, 6.0),
    ]
    added_df = publish_new_rows(feed(spark, delivery_rows), lake, warehouse)
    assert values(added_df, "median_sale_price") == [(3,), (3,), (6,)]


def test_reports_are_not_built_when_fact_table_fails(spark, warehouse, states_csv):
    warehouse.replace(CONSOLIDATED_TABLE, feed(spark, [feed_row(price=1e30)]))
    with pytest.raises(ArithmeticException):
        build(warehouse, states_csv)
    tables = {table.name for table in spark.catalog.listTables(warehouse.database)}
    assert not tables & {marts.FACT, *marts.REPORTS}


def test_refresh_retry_recovers_from_crash_during_append(
    spark, tmp_path, warehouse, states_csv
):
    lake = create_lake(spark, tmp_path, [feed_row(0)])
    same_key_rows = [feed_row(1, active_listings=listings) for listings in range(20)]
    snapshot = write_snapshot(
        tmp_path / "week.gz", [*same_key_rows, feed_row(1, duration=None)]
    )
    with crash_on_call(Storage, "move", after=2), pytest.raises(SimulatedCrash):
        refresh(snapshot, lake, warehouse, states_csv)
    assert not spark.catalog.tableExists(f"{warehouse.database}.{CONSOLIDATED_TABLE}")

    tables = refresh(snapshot, Lake(spark, lake.location), warehouse, states_csv)
    assert tables["lake"].count() == tables[CONSOLIDATED_TABLE].count() == 22
    assert values(tables[marts.PRICE_REPORT], "count_regions") == [(1,), (20,)]


def test_lake_lock_prevents_concurrent_runs(spark, tmp_path, warehouse, states_csv):
    snapshot = write_snapshot(tmp_path / "week.gz", [feed_row()])
    location = str(tmp_path / "lake")
    with Lake(spark, location).writing(), pytest.raises(LocationBusyError):
        refresh(snapshot, Lake(spark, location), warehouse, states_csv)


def test_compaction_removes_only_exact_duplicates_and_preserves_source(spark, tmp_path):
    distinct_rows = [feed_row(0), feed_row(0, last_updated=None), feed_row(1)]
    lake = Lake(spark, str(tmp_path / "lake"))
    feed(spark, distinct_rows * 4).repartition(6).write.parquet(lake.location)
    files_before = data_files(lake.location)
    target = Lake(spark, str(tmp_path / "compacted"))
    compact(lake, target)
    assert values(target.read()) == values(feed(spark, distinct_rows))
    assert len(data_files(target.location)) < len(files_before)
    assert data_files(lake.location) == files_before
    with pytest.raises(FileExistsError):
        compact(lake, target)


def test_compaction_range_partitions_large_files_by_period(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    target = Lake(spark, str(tmp_path / "compacted"))
    feed(spark, map(feed_row, [*range(80)] * 2)).repartition(2).write.parquet(
        lake.location
    )
    compact(lake, target)
    period_columns = [
        pq.read_table(file)["period_begin"] for file in data_files(target.location)
    ]
    periods = sum(sorted(column.to_pylist() for column in period_columns), [])
    assert len(period_columns) == sizing.MIN_FILES
    assert periods == [feed_row(week)["period_begin"] for week in range(80)]


def test_as_of_query_excludes_later_periods_and_revisions(spark):
    existing_rows = [
        feed_row(0, 1.0),
        feed_row(1, 2.0, last_updated=None),
        feed_row(2, 3.0, last_updated=datetime(2024, 3, 1)),
        feed_row(9, 4.0, last_updated=datetime(2020, 1, 1)),
    ]
    revisions_df = deliveries(spark, [delivered(0, 0, 5.0), delivered(1, 0, 6.0)])

    def get_prices_as_of(timestamp):
        return values(
            get_rows_as_of(feed(spark, existing_rows), revisions_df, timestamp),
            "median_sale_price",
        )

    assert get_prices_as_of(datetime(2024, 2, 1)) == [(1,), (2,)]
    assert get_prices_as_of(delivery_time(0)) == [(2,), (3,), (4,), (5,)]


def test_upsert_is_order_independent_and_recovers_from_crash(spark, tmp_path):
    lake_df = feed(spark, [feed_row(0, 1.0), feed_row(0, 2.0), *[feed_row(1, 3.0)] * 2])
    older_df = deliveries(
        spark, [delivered(0, 0, 4.0), delivered(0, 2, 5.0, region_id=None)]
    )
    newer_df = deliveries(spark, [*[delivered(1, 0, 6.0)] * 2, delivered(1, 0, 7.0)])
    table_path = str(tmp_path / "table")
    quarantine_path = str(tmp_path / "quarantine")

    table = open_revised_table(spark, table_path, lake_df)
    with crash_on_call(Storage, "move"), pytest.raises(SimulatedCrash):
        upsert(table, older_df, quarantine_path)
    for delivery_df in (newer_df, older_df, newer_df):
        result_df = upsert(
            open_revised_table(spark, table_path, lake_df), delivery_df, quarantine_path
        )
        assert values(result_df, "median_sale_price") == [(3,), (3,), (6,), (7,)]
    assert values(spark.read.parquet(quarantine_path), "median_sale_price") == [(5,)]


def test_append_is_evenly_partitioned_and_empty_append_writes_no_files(
    spark, sample_tables
):
    empty_append_stats = steps.skip_empty_append(spark, str(sample_tables)).first()
    repartition_stats = steps.repartition_output(spark, str(sample_tables)).first()
    assert empty_append_stats.file_count == 1 < repartition_stats.file_count
    assert empty_append_stats.row_count == repartition_stats.row_count
    assert repartition_stats.most_rows - repartition_stats.fewest_rows <= 1
