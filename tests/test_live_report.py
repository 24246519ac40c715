"""Tests that the incrementally updated report matches a full rebuild from the updated lake."""

import re
from datetime import datetime
from unittest.mock import patch

import pytest

from housetide.jobs import live_report
from housetide.jobs.live_report import LiveReport
from housetide.plans.reports import price_report
from housetide.plans.star import build_star_from_feed
from housetide.sources.lake import Lake
from housetide.sources.merge_table import MergeTable
from tests.support import (
    SimulatedCrash,
    crash_on_call,
    executed_plan,
    feed,
    feed_row,
    create_lake,
    settings,
    values,
)

LATER_TIMESTAMP = datetime(2030, 1, 1)
BIRCH_REGION = {"region_id": 20, "region_name": "Birch, CA metro area"}
DALE_REGION = {
    "region_id": 30,
    "region_name": "Dale, TX",
    "region_type": "county",
    "region_type_id": 2,
}

STORED_ROWS = [
    feed_row(0, 1.0),
    feed_row(60, 2.0, region_name="Old Alder, TX metro area"),
    feed_row(-60, 3.0, **BIRCH_REGION),
    feed_row(0, 4.0, **DALE_REGION),
    feed_row(0, 5.0, region_id=None, region_name="Elm, TX metro area"),
]
DELIVERY_ROWS = [
    # The second row supersedes the only row that maps the name Old Alder to region 10.
    feed_row(
        60, 6.0, region_id=11, region_name="Old Alder, TX metro area", last_updated=None
    ),
    feed_row(
        60,
        7.0,
        region_id=12,
        region_name="Old Alder, TX metro area",
        last_updated=LATER_TIMESTAMP,
    ),
    # Maps the county type ID to metro, which adds Dale's earlier week to the report.
    feed_row(1, 8.0, region_id=40, region_type_id=2, duration="4 weeks"),
    # Has a null region name in the report, like Elm's row for the same week.
    feed_row(
        0,
        9.0,
        region_id=None,
        region_name="Fir, TX metro area",
        period_end=LATER_TIMESTAMP,
    ),
    # An update to an existing key, which is ignored.
    feed_row(-60, 10.0, **BIRCH_REGION),
]


@pytest.fixture
def live(spark, states, tmp_path):
    report = LiveReport(
        create_lake(spark, tmp_path, STORED_ROWS), states, str(tmp_path / "live")
    )
    report.rebuild()
    return report


def collect_prices(live):
    return values(live.report.read(), "region_name", "avg_median_sale_price")


def assert_up_to_date(live):
    rebuilt_df = price_report(build_star_from_feed(live.lake.read(), live.states))
    assert values(live.report.read()) == values(rebuilt_df)


def test_apply_inserts_and_deletes_without_rewriting_unchanged_rows(spark, live):
    files_before = set(live.report.read().inputFiles())
    live.apply(feed(spark, DELIVERY_ROWS))
    assert_up_to_date(live)
    assert ("Old Alder", 1.0) not in collect_prices(live)
    files_after = set(live.report.read().inputFiles())
    assert files_before < files_after
    assert ("Birch",) not in values(
        spark.read.parquet(*files_after - files_before), "region_name"
    )

    live.apply(feed(spark, DELIVERY_ROWS))
    assert set(live.report.read().inputFiles()) == files_after


def test_region_rename_backfills_earlier_weeks_after_two_crashes(
    spark, states, live, tmp_path
):
    renamed_df = feed(
        spark, [feed_row(9, duration="4 weeks", region_id=20, region_name="Beech, CA")]
    )
    with crash_on_call(MergeTable, "exchange"), pytest.raises(SimulatedCrash):
        live.apply(renamed_df)
    with crash_on_call(Lake, "append"), pytest.raises(SimulatedCrash):
        live.apply(renamed_df)
    restarted = LiveReport(live.lake, states, str(tmp_path / "live"))
    restarted.apply(renamed_df)
    assert_up_to_date(restarted)
    assert ("Beech", 3.0) in collect_prices(restarted)


def test_apply_detects_rows_appended_by_another_job(spark, live):
    with live.lake.writing():
        live.lake.append(feed(spark, [feed_row(5, 11.0, **BIRCH_REGION)]))
    live.apply(feed(spark, []))
    assert ("Birch", 11.0) in collect_prices(live)


def test_routine_weekly_update_scans_only_affected_period(spark, live):
    with patch.object(
        live_report, "materialize", wraps=live_report.materialize
    ) as materialize_spy:
        live.apply(
            feed(
                spark,
                [
                    feed_row(0, 12.0, **BIRCH_REGION),
                    feed_row(0, 13.0, period_end=LATER_TIMESTAMP),
                ],
            )
        )
    assert_up_to_date(live)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "4000"}):
        plans = "".join(
            executed_plan(call.args[0]) for call in materialize_spy.call_args_list
        )
    scans = [line for line in plans.splitlines() if live.lake.location in line]
    assert scans and all(
        "GreaterThanOrEqual(period_begin,2024-01-01" in scan for scan in scans
    )
    assert re.search(r"Join \[xxhash64\(place#\d+, period_begin#", plans)
