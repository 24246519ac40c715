"""Tests for withdrawing deliveries from small lakes, including idempotency and crash recovery."""

from pathlib import Path

import pytest

from housetide.cli import main
from housetide.jobs.compaction import compact
from housetide.jobs.withdrawal import withdraw
from housetide.sources.deliveries import land_deliveries, read_deliveries
from housetide.sources.lake import Lake, UnreadableLakeError
from housetide.sources.storage import Storage
from housetide.streaming.arrivals import append_arrivals
from tests.support import (
    SimulatedCrash,
    crash_on_call,
    data_files,
    delivered,
    deliveries,
    delivery_time,
    feed_row,
    create_lake,
    values,
)

# Each price encodes its source as 10 * delivery + week. Delivery 1 is the bad delivery.
FIRST_BATCH = [
    delivered(0, 1, 1.0),
    delivered(1, 0, 10.0),
    delivered(1, 1, 11.0),
    *[delivered(1, 2, 12.0)] * 2,
    delivered(1, 3, 13.0),
    delivered(1, 4, 14.0, region_id=None),
]
SECOND_BATCH = [
    *[delivered(2, 2, 22.0)] * 2,
    delivered(2, 5, 25.0),
    delivered(3, 2, 32.0),
    delivered(3, 4, 34.0, region_id=None),
]
REPAIRED_PRICES = [0, 0, 1, 22, 22, 25, 34]
WITHDRAWN_PRICES = [12, 12, 13, 14]


def collect_prices(df):
    return [price for (price,) in values(df, "median_sale_price")]


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landing"))
    land_deliveries(deliveries(spark, FIRST_BATCH + SECOND_BATCH), folder)
    return folder


@pytest.fixture(scope="module")
def kept(spark, landing):
    return read_deliveries(spark, landing)


@pytest.fixture
def lake(spark, tmp_path):
    populated_lake = create_lake(spark, tmp_path / "with space", [feed_row(0, 0.0)] * 2)
    for batch in (FIRST_BATCH, SECOND_BATCH):
        append_arrivals(deliveries(spark, batch), populated_lake)
    return populated_lake


def test_withdrawal_backfills_from_later_deliveries_and_keeps_unaffected_files(
    spark, lake, landing, tmp_path
):
    files_before = data_files(lake.location)
    quarantine = f"{tmp_path}/quarantine"
    path_args = [
        f"--lake={lake.location}",
        f"--landing={landing}",
        f"--quarantine={quarantine}",
    ]
    command = ["withdraw", *path_args, f"--at={delivery_time(1)}"]
    main(command)
    assert collect_prices(spark.read.parquet(lake.location)) == REPAIRED_PRICES
    assert collect_prices(read_deliveries(spark, quarantine)) == WITHDRAWN_PRICES
    ((replaced_file, _),) = files_before.items() - data_files(lake.location).items()
    assert list(Path(lake.location).glob(f"_replaced/[!.]*{replaced_file.name}"))

    files_after = data_files(tmp_path)
    main(command)
    assert data_files(tmp_path) == files_after


@pytest.mark.parametrize("moves_done", [0, 1, 2])
def test_interrupted_withdrawal_can_be_rerun(spark, lake, kept, tmp_path, moves_done):
    arguments = (lake, kept, delivery_time(1), f"{tmp_path}/quarantine")
    with crash_on_call(Storage, "move", after=moves_done), pytest.raises(
        SimulatedCrash
    ):
        withdraw(*arguments)
    if moves_done:
        with pytest.raises(UnreadableLakeError):
            lake.read()
    withdraw(*arguments)
    assert collect_prices(lake.read()) == REPAIRED_PRICES
    assert (
        collect_prices(read_deliveries(spark, f"{tmp_path}/quarantine"))
        == WITHDRAWN_PRICES
    )


def test_withdrawn_delivery_is_excluded_from_backfill_and_reload(lake, kept, tmp_path):
    for delivery_number in (2, 1):
        withdraw(lake, kept, delivery_time(delivery_number), f"{tmp_path}/quarantine")
    append_arrivals(kept, lake)
    assert collect_prices(lake.read()) == [0, 0, 1, 32, 34]


def test_compaction_preserves_withdrawals_and_row_lineage(spark, lake, kept, tmp_path):
    compacted_lake = Lake(spark, f"{tmp_path}/compacted")
    withdraw(lake, kept, delivery_time(2), f"{tmp_path}/quarantine")
    compact(lake, compacted_lake)
    withdraw(compacted_lake, kept, delivery_time(1), f"{tmp_path}/quarantine")
    assert collect_prices(compacted_lake.read()) == [0, 1, 32, 34]


def test_withdrawing_the_only_delivery_leaves_no_rows(spark, tmp_path):
    lake = Lake(spark, f"{tmp_path}/lake")
    delivery_df = deliveries(spark, [delivered(0)])
    append_arrivals(delivery_df, lake)
    withdraw(lake, delivery_df, delivery_time(0), f"{tmp_path}/quarantine")
    assert collect_prices(lake.read()) == []


def test_archived_rows_cannot_be_withdrawn(spark, kept, tmp_path):
    kept.write.parquet(f"{tmp_path}/archive")
    lake = Lake(spark, f"{tmp_path}/lake", f"{tmp_path}/archive")
    files_before = data_files(tmp_path)
    with pytest.raises(PermissionError):
        withdraw(lake, kept, delivery_time(1), f"{tmp_path}/quarantine")
    assert data_files(tmp_path) == files_before
