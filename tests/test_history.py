"""Tests for measure revisions and region history, using hand-computed expected values."""

from datetime import timedelta

from housetide.history import regions, revisions
from housetide.series.weekly import weekly_prices
from tests.support import (
    delivered,
    deliveries,
    delivery_time,
    feed,
    feed_row,
    monday,
    values,
)


def create_region_feed(spark, *rows):
    """Create a feed DataFrame from (week, region ID, name) tuples, using the ID as the price."""
    return feed(
        spark,
        [
            feed_row(week, float(region_id), region_id=region_id, region_name=name)
            for week, region_id, name in rows
        ],
    )


def test_key_is_revised_only_when_distinct_rows_change(spark):
    previous_rows = [delivered(0, week) for week in (0, 1, 2)]
    current_rows = [
        delivered(1, 0, last_updated=None),
        delivered(1, 0),
        delivered(1, 3),
    ]
    current_rows += [delivered(1, 1), delivered(1, 1, 2.0)]
    changes_df = revisions.find_changed_keys(
        deliveries(spark, previous_rows + current_rows)
    )
    actual = values(
        changes_df, "period_begin", "change_type", "rows_before", "rows_after"
    )
    assert [row[1:] for row in actual] == [
        ("revised", 1, 2),
        ("dropped", 1, 0),
        ("added", 0, 1),
    ]


def test_stale_price_check_uses_latest_non_null_delivered_price(spark):
    stored_df = feed(spark, [feed_row(0, 4.0), feed_row(0, 2.0), feed_row(1, 4.0)])
    rows = [
        delivered(0, 0, 5.0),
        delivered(1, 0, None),
        delivered(0, 1, 9.0),
        delivered(1, 1, 4.0),
    ]
    actual = values(revisions.find_stale_prices(stored_df, deliveries(spark, rows)))
    assert [row[4:] for row in actual] == [(4, 5, delivery_time(0), 1.25)]


def test_reverted_measure_creates_new_version(spark):
    rows = [
        delivered(delivery_index, 0, price)
        for delivery_index, price in enumerate([1.0, 1.0, None, 1.0])
    ]
    assert [
        row[4:]
        for row in values(revisions.build_measure_versions(deliveries(spark, rows)))
    ] == [
        (1, 1, 100, delivery_time(0), delivery_time(2)),
        (2, None, 100, delivery_time(2), delivery_time(3)),
        (3, 1, 100, delivery_time(3), None),
    ]


def test_revisions_are_grouped_by_full_weeks_since_period_end(spark):
    rows = [
        delivered(delivery_index, 21, price)
        for delivery_index, price in enumerate([8.0, 6.0, 6.0])
    ]
    actual = values(revisions.summarize_revisions_by_age(deliveries(spark, rows)))
    assert actual == [(1, 1, 1, 0.25, 0.25), (2, 1, 0, None, None)]


def test_region_name_is_valid_from_its_first_period_end(spark):
    feed_df = create_region_feed(
        spark, (0, 1, "A"), (1, 1, "B"), (1, 1, "A"), (2, 1, "B")
    )
    first_period_end, third_period_end = (
        monday(week) + timedelta(days=6) for week in (0, 2)
    )
    assert values(regions.build_name_history(feed_df)) == [
        (1, 1, "A", first_period_end, third_period_end, False),
        (1, 2, "B", third_period_end, None, True),
    ]


def test_price_histories_link_only_non_overlapping_region_ids(spark):
    renumbered_rows = (0, 3, "A"), (1, 1, "A"), (2, 1, "B"), (3, 2, "B")
    same_name_rows = (0, 4, "C"), (1, 4, "C"), (1, 5, "C")
    feed_df = create_region_feed(spark, *renumbered_rows, *same_name_rows)
    groups_df = regions.build_identity_groups(feed_df)
    assert [row[1:] for row in values(groups_df)] == [(1, 3, 2)] * 3 + [(4, 2, 1)] * 2
    histories_df = regions.link_price_histories(weekly_prices(feed_df), groups_df)
    assert values(histories_df, "place_id", "week_start", "price") == [
        *((1, monday(week), region_id) for week, region_id, _ in renumbered_rows),
        *(
            (region_id, monday(week), region_id)
            for week, region_id, _ in same_name_rows
        ),
    ]
