"""Tests for snapshots, the lake, locks and merge tables, including crash recovery."""

import gzip
import logging
import os
import time
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, ArithmeticException

from housetide.operators.ranking import first_row_per_group
from housetide.schema import FEED_COLUMNS, FEED_SCHEMA, LAKE_KEY
from housetide.sources.deliveries import land_deliveries
from housetide.sources.inputs import Inputs
from housetide.sources.lake import Lake, UnreadableLakeError
from housetide.sources.lock import LocationBusyError, exclusive
from housetide.sources.merge_table import MergeTable
from housetide.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    new_run_folder,
    write_table,
)
from housetide.sources.seed import default_states
from housetide.sources.snapshot import land_snapshot, read_snapshot
from housetide.sources.storage import Storage
from housetide.sources.warehouse import Warehouse
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    crash_on_call,
    data_files,
    delivered,
    deliveries,
    executed_plan,
    feed,
    feed_row,
    settings,
    snapshot_line,
    values,
    write_snapshot,
)


def test_land_snapshot_restores_each_file_in_line_order(spark, sample_tables, tmp_path):
    lines_df = Inputs(spark, str(sample_tables)).snapshot_lines()
    land_snapshot(lines_df.repartition(5), str(tmp_path / "snapshot"))
    expected = {}
    for name, _, text in values(lines_df):
        expected.setdefault(f"file_name={name}", []).append(text + "\n")
    files = sorted(tmp_path.glob("snapshot/*/*.gz"))
    landed = [
        (file.parent.name, gzip.decompress(file.read_bytes()).decode())
        for file in files
    ]
    assert landed == [(name, "".join(lines)) for name, lines in expected.items()]


def test_snapshot_round_trip(spark, tmp_path):
    rows = [
        feed_row(0),
        feed_row(0),
        feed_row(1, None, region_id=2**40, region_name=" Öst, NA"),
    ]
    snapshot = write_snapshot(tmp_path / "week.tsv.gz", rows)
    assert_same_rows(
        read_snapshot(spark, snapshot).rows().toArrow(), feed(spark, rows).toArrow()
    )


def test_header_mismatch_is_logged_and_fields_are_read_by_position(
    spark, tmp_path, caplog
):
    quoted = "\t".join(f'"{name}"' for name in FEED_COLUMNS)
    reordered = "\t".join(reversed(FEED_COLUMNS))
    for name, header in {"quoted.tsv": quoted, "reordered.tsv": reordered}.items():
        (tmp_path / name).write_text(
            f"{header}\n \t\n{snapshot_line(feed_row())}\tsurplus\n"
        )
    with caplog.at_level(logging.INFO, "housetide"):
        df = read_snapshot(spark, str(tmp_path)).rows()
    assert values(df, "region_id") == [(10,), (10,)]
    assert "Read 2 rows" in caplog.text
    assert "reordered.tsv" in caplog.text and "quoted.tsv" not in caplog.text


def test_line_numbers_are_consecutive_across_uncompressed_file_splits(spark, tmp_path):
    (tmp_path / "plain.tsv").write_text("\n".join(map(str, range(1, 3001))))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3k"}):
        snapshot = read_snapshot(spark, str(tmp_path))
    assert snapshot.row_count == 2999
    assert values(snapshot.lines, "line_no", "line_text") == [
        (n, str(n)) for n in range(1, 3001)
    ]


def test_materialize_writes_to_shared_folder(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(SHARED_FOLDER_SETTING, str(tmp_path))
    files = materialize(session.range(3)).inputFiles()
    assert files and all(f"{tmp_path}/" in file for file in files)


def test_write_table_does_not_overwrite_existing_folder(spark, tmp_path):
    (tmp_path / "kept.txt").touch()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "kept.txt").exists()


def test_caller_session_config_is_not_modified(spark, tmp_path):
    session = spark.newSession()
    conf_before = session.conf.getAll
    Inputs(session, str(tmp_path)).growable_lake()
    Warehouse.for_one_run(session)
    assert session.conf.getAll == conf_before


def test_land_deliveries_appends_new_parts_and_skips_replays(spark, tmp_path):
    first = [delivered(0, 0)] * 2
    second = [delivered(0, 1), delivered(1, 2)]
    for batch in (first, second, first + second):
        land_deliveries(deliveries(spark, batch), str(tmp_path))
    landed_df = spark.read.parquet(str(tmp_path)).drop("delivery")
    assert values(landed_df) == values(deliveries(spark, first + second))


def test_default_states_cover_nine_divisions(spark):
    states = default_states(spark).collect()
    assert [len(set(column)) for column in zip(*states)] == [51, 51, 4, 9]


def test_shared_folder_is_optional_only_in_local_mode():
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = "local[2]"
    assert new_run_folder(session, "a") != new_run_folder(session, "a")
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        new_run_folder(session, "a")


def append(lake, rows):
    with lake.writing():
        return lake.append(rows)


def test_append_interrupted_before_commit_is_not_visible(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    with lake.writing(), crash_on_call(Storage, "write_text"), pytest.raises(
        SimulatedCrash
    ):
        lake.append(feed(spark, [feed_row()]))
    with lake.writing():
        assert lake.is_empty()


def test_next_writer_completes_append_interrupted_while_moving_files(spark, tmp_path):
    df = feed(spark, [feed_row(price=price) for price in range(12)]).repartition(4)
    with crash_on_call(Storage, "move", after=1), pytest.raises(SimulatedCrash):
        append(Lake(spark, str(tmp_path)), df)
    lake = Lake(spark, str(tmp_path))
    assert len(data_files(tmp_path)) == 1
    with pytest.raises(UnreadableLakeError):
        lake.read()
    with lake.writing():
        assert values(lake.read()) == values(df)


def test_lake_is_plain_parquet_and_does_not_modify_archive(spark, tmp_path):
    archive = str(tmp_path / "archive")
    feed(spark, [feed_row(0)]).write.parquet(archive)
    files_before = data_files(archive)
    lake = Lake(spark, str(tmp_path / "lake"), archive)
    append(lake, feed(spark, [feed_row(1)]))
    latest_append = append(lake, feed(spark, [feed_row(2, price=7.0)]))
    assert lake.read().count() == 3
    assert spark.read.parquet(lake.location).count() == 2
    assert values(lake.read_append(latest_append), "median_sale_price") == [(7,)]
    assert data_files(archive) == files_before


def test_lock_is_held_past_initial_lease_and_released_on_exit(spark, tmp_path):
    storage = Storage(spark, str(tmp_path))
    folder = str(tmp_path)
    with exclusive(storage, folder, lease=2):
        time.sleep(2.2)
        with pytest.raises(LocationBusyError), exclusive(storage, folder, lease=2):
            pass
    assert not list(tmp_path.iterdir())


def test_stale_lock_expires(spark, tmp_path):
    stale_lock = tmp_path / "_lock-killed"
    stale_lock.touch()
    os.utime(stale_lock, (0, 0))
    with exclusive(Storage(spark, str(tmp_path)), str(tmp_path)):
        assert stale_lock.exists()


@pytest.fixture
def merge_table(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), FEED_SCHEMA, LAKE_KEY)
    table.replace(
        feed(spark, [*map(feed_row, range(150)), feed_row(period_begin=None)])
    )
    return table


def reopen_table(table):
    return MergeTable.at(table.spark, table.location)


def count_physical_rows(table):
    return sum(pq.read_metadata(file).num_rows for file in data_files(table.location))


def dearest(rows):
    return first_row_per_group(rows, LAKE_KEY, ["median_sale_price DESC"])


def test_merge_writes_only_changed_keys(spark, merge_table):
    files_before = data_files(merge_table.location)
    rows = [feed_row(week, 1.0 if week % 60 else 1e6) for week in range(150)]
    for _ in range(2):
        reopen_table(merge_table).merge(feed(spark, rows), dearest)
        assert count_physical_rows(merge_table) == 151 + 3
    assert files_before.items() < data_files(merge_table.location).items()
    prices = values(reopen_table(merge_table).read(), "median_sale_price")
    assert prices == [(3e5,)] * 148 + [(1e6,)] * 3


def test_replayed_batch_is_skipped_even_after_compaction(spark, merge_table):
    for _ in range(2):
        changes_df = feed(spark, [feed_row(1), feed_row(period_begin=None)])
        reopen_table(merge_table).merge(changes_df, lambda rows: rows, batch=0)
        reopen_table(merge_table).compact()
    table = reopen_table(merge_table)
    assert table.read().count() == 153 and "Join" not in executed_plan(table.read())
    superseded = [Path(folder).name for folder in table.superseded_folders()]
    assert len(superseded) == 3
    assert not any(
        Path(file).parent.name in superseded for file in table.read().inputFiles()
    )


def test_key_can_be_deleted_and_reinserted(spark, merge_table):
    merge_table.merge(
        feed(spark, [feed_row(10), feed_row(11)]), lambda rows: rows.limit(0)
    )
    merge_table.merge(feed(spark, [feed_row(10, 7.0)]), dearest)
    assert (
        values(reopen_table(merge_table).read(), "median_sale_price")
        == [(7,)] + [(3e5,)] * 149
    )


def test_failed_merge_leaves_table_unchanged(spark, merge_table):
    with crash_on_call(Storage, "move"), pytest.raises(SimulatedCrash):
        merge_table.merge(feed(spark, [feed_row(1)]), lambda rows: rows)
    assert reopen_table(merge_table).read().count() == 151


def test_stale_writer_cannot_commit(spark, merge_table):
    reopen_table(merge_table).replace(feed(spark, [feed_row(1)]))
    with pytest.raises(FileExistsError):
        merge_table.replace(feed(spark, [feed_row(2)]))


def test_warehouse_finds_tables_missing_from_catalog(spark, tmp_path):
    df = spark.range(4).selectExpr("id", "int(id % 2) AS half")
    Warehouse(spark, str(tmp_path), "earlier_session").replace("numbers", df, "half")
    assert values(
        Warehouse(spark, str(tmp_path), "later_session").table("numbers")
    ) == values(df)


def test_replaced_table_stays_readable_and_failed_write_is_not_visible(spark):
    warehouse = Warehouse.for_one_run(spark)
    warehouse.replace("numbers", spark.range(1))
    old_version_df = spark.read.parquet(warehouse.folder("numbers"))
    warehouse.replace("numbers", spark.range(2))
    with pytest.raises(ArithmeticException):
        warehouse.replace("numbers", spark.range(3).selectExpr("1 div id AS id"))
    assert (old_version_df.count(), warehouse.table("numbers").count()) == (1, 2)
    assert [Path(folder).name[:6] for folder in warehouse.superseded_folders()] == [
        "000001",
        "000003",
    ]


def test_different_warehouses_cannot_share_database_name(spark, tmp_path):
    Warehouse(spark, f"{tmp_path}/first one", "shared_name")
    Warehouse(spark, f"file://{tmp_path}/first one/", "shared_name")
    with pytest.raises(ValueError, match="already belongs"):
        Warehouse(spark, f"{tmp_path}/second", "shared_name")
