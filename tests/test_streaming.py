"""Tests for streaming jobs with split batches, late deliveries and crashes."""

from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from housetide.jobs.ingest import find_new_rows_in_small_batch
from housetide.sources.deliveries import stream_deliveries
from housetide.sources.merge_table import MergeTable
from housetide.sources.storage import Storage
from housetide.streaming.alerts import raise_revision_alerts
from housetide.streaming.arrivals import load_arrivals, monitor_lateness
from housetide.streaming.current import (
    maintain_cleaned,
    maintain_latest_figures,
    maintain_state_weeks,
)
from tests.support import (
    crash_on_call,
    data_files,
    delivered,
    deliveries,
    delivery_time,
    executed_plan,
    feed,
    feed_row,
    create_lake,
    settings,
    values,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that appends rows to the landing zone and runs a job from its checkpoint."""

    def land_and_run(job, *rows):
        landing_path = str(tmp_path / "landing")
        if rows:
            deliveries(spark, rows).write.parquet(landing_path, mode="append")
        return job(stream_deliveries(spark, landing_path), str(tmp_path / "job"))

    return land_and_run


def test_key_is_loaded_exactly_once_from_first_delivery_despite_crash(
    spark, run, tmp_path
):
    lake = create_lake(spark, tmp_path, [feed_row(0)])
    job = partial(load_arrivals, lake=lake)
    rows = [delivered(0, 0, 1.0), *[delivered(0, 1, 2.0)] * 2, delivered(1, 1, 3.0)]
    with crash_on_call(Storage, "move"), pytest.raises(StreamingQueryException):
        run(job, *rows, delivered(1, 2, 4.0, region_id=None))
    assert values(run(job), "median_sale_price") == [(2,), (2,), (4,)]

    files_before = data_files(lake.location)
    run(job, delivered(2, 2, 5.0, region_id=None))
    assert data_files(lake.location) == files_before


def test_small_batch_filters_lake_with_broadcast_join_before_shuffle(spark, tmp_path):
    lake = create_lake(spark, tmp_path, map(feed_row, range(9)))
    new_rows_df = find_new_rows_in_small_batch(
        feed(spark, [feed_row(8), feed_row(9, 2.0)]), lake.read()
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "4000"}):
        plan_above_scan = executed_plan(new_rows_df).partition(lake.location)[0]
    assert plan_above_scan.rfind("BroadcastHashJoin") > plan_above_scan.rfind(
        "Exchange hashpartitioning"
    )
    assert values(new_rows_df, "median_sale_price") == [(2,)]


def test_keys_are_reassigned_to_earlier_delivery_arriving_out_of_order(spark, run):
    job = partial(monitor_lateness, lake_rows=feed(spark, [feed_row(0)]))
    run(job, delivered(1, 21), delivered(1, 0), delivered(1, 1))
    assert values(run(job, delivered(0, 21))) == [
        (delivery_time(0), "on_time", 1, 3),
        (delivery_time(1), "backfill", 1, 150),
    ]


def test_older_delivery_does_not_overwrite_newer_delivery(run):
    run(maintain_latest_figures, delivered(2, 0, None, active_listings=5))
    latest_df = run(
        maintain_latest_figures, delivered(1), delivered(2, 0, None, active_listings=7)
    )
    assert [row[4:] for row in latest_df.collect()] == [
        (None, 7, delivery_time(1), delivery_time(2))
    ]


def test_later_row_replaces_cleaned_row_only_if_ranked_first(run, states):
    job = partial(maintain_cleaned, states=states)
    run(job, delivered(0, 0, 1.0), delivered(0, 1, 2.0))
    newer_timestamp = feed_row(0)["last_updated"] + timedelta(days=1)
    cleaned_df = run(
        job, delivered(1, 0, 3.0, last_updated=newer_timestamp), delivered(1, 1, 4.0)
    )
    assert values(cleaned_df, "median_sale_price") == [(2,), (3,)]


def test_state_aggregates_count_split_delivery_once_and_replace_older_delivery(
    run, states
):
    job = partial(maintain_state_weeks, states=states)
    run(
        job,
        delivered(1, 0, 10.0),
        delivered(0, 0, 99.0, region_id=11, region_name="B, CA"),
    )
    with crash_on_call(MergeTable, "exchange", after=1), pytest.raises(
        StreamingQueryException
    ):
        run(
            job,
            delivered(1, 0, 20.0),
            delivered(1, 0, 60.0, region_id=11),
            delivered(0, 0, 99.0),
        )
    columns = (
        "state_name",
        "row_count",
        "region_count",
        "listings_total",
        "mean_price",
    )
    assert values(run(job), *columns) == [("Texas", 3, 2, 300, 30.0)]


def test_each_alert_is_raised_once(run):
    run(raise_revision_alerts, delivered(0, 0, 100.0), delivered(1, 0, 102.0))
    with crash_on_call(MergeTable, "exchange"), pytest.raises(StreamingQueryException):
        run(raise_revision_alerts, delivered(2, 0, None), delivered(3, 0, 99.0))
    alerts_df = run(raise_revision_alerts, delivered(4, 0, 110.0))
    assert values(alerts_df, "previous_at", "previous_price", "price") == [
        (delivery_time(1), 102, 99),
        (delivery_time(3), 99, 110),
    ]
