"""Tests for data quality checks and their audit output, with hand-computed expected results."""

import math
from datetime import datetime

import pyarrow as pa

from housetide.plans.star import build_star_from_feed
from housetide.quality.audit import audit_cleaning, find_unmatched_region_names
from housetide.quality.constraints import (
    check_referential_integrity,
    find_key_conflicts,
    count_nulls,
    uniqueness,
)
from housetide.quality.continuity import (
    summarise_deliveries,
    check_freshness,
    missing_weeks,
)
from housetide.quality.lines import validate_lines
from housetide.quality.reconciliation import reconcile_price_change, reconcile_windows
from housetide.quality.values import (
    check_rules,
    build_value_rules,
    profile_metrics_by_year,
)
from tests.support import (
    delivered,
    deliveries,
    feed,
    feed_row,
    create_lake,
    monday,
    snapshot_line,
    values,
)


def test_duplicate_keys_are_written_with_counts(spark, tmp_path):
    df = feed(
        spark, [feed_row(region_id=region) for region in (1, 1, 1, 2, None, None)]
    )
    assert values(uniqueness(df, ["region_id"], f"{tmp_path}/repeats")) == [
        (6, 2, 1, 3, False)
    ]
    assert values(spark.read.parquet(f"{tmp_path}/repeats")) == [(1, 3)]


def test_invalid_rows_are_quarantined_with_all_violated_rules(spark, tmp_path):
    rows = [
        feed_row(),
        feed_row(price=None),
        feed_row(price=math.nan, region_type="Metro"),
    ]
    check_rules(feed(spark, rows), build_value_rules(), f"{tmp_path}/quarantine")
    violations = values(spark.read.parquet(f"{tmp_path}/quarantine"), "broken_rules")
    assert violations == [(["known_type", "price_positive"],)]


def test_every_line_is_either_quarantined_or_parsed(spark, tmp_path):
    # Synthetic input in which every line except the second is malformed.
    raw_lines = [
        "not\ta\theader",
        snapshot_line(feed_row(0)),
        " \t",
        "export finished",
        snapshot_line(feed_row(price="$5", active_listings="12.0", duration=None)),
        snapshot_line(feed_row(region_id="NA")),
    ]
    lines_table = pa.table(
        {"file_name": ["a"] * 6, "line_no": range(1, 7), "line_text": raw_lines}
    )
    quarantine_path = str(tmp_path / "quarantine")
    accepted_path = str(tmp_path / "accepted")
    errors_df = validate_lines(
        spark.createDataFrame(lines_table), quarantine_path, accepted_path
    )
    assert values(errors_df.drop("file_name")) == [
        (1, "bad_header", 3, None),
        (3, "blank", 2, None),
        (4, "cell_count", 1, None),
        (5, "bad_cell", 40, "median_sale_price"),
        (6, "missing_key", 40, "region_id"),
    ]
    quarantined = values(spark.read.parquet(quarantine_path), "line_no", "line_text")
    assert quarantined == [line for line in enumerate(raw_lines, 1) if line[0] != 2]
    assert values(spark.read.parquet(accepted_path)) == values(
        feed(spark, [feed_row(0)])
    )


def test_dropped_rows_are_written_with_first_matching_reason(spark, states, tmp_path):
    rows = [
        *[feed_row(0, 1.0)] * 3,
        feed_row(0, 2.0),
        feed_row(1, 3.0, active_listings=None, region_name=None),
        feed_row(2, 4.0, region_name=None),
    ]
    dropped_path = str(tmp_path / "dropped")
    summary_df = audit_cleaning(
        create_lake(spark, tmp_path, rows).read(), states, dropped_path
    )
    assert values(summary_df) == [(2024, 6, 1, 1, 3, 1, 0)]
    assert values(spark.read.parquet(dropped_path), "median_sale_price", "reason") == [
        (1, "duplicate"),
        (1, "duplicate"),
        (2, "duplicate"),
        (3, "no_listings"),
        (4, "no_state"),
    ]


def test_state_suggestion_matches_whole_words_after_any_comma(spark, states):
    expected = {
        "Alder, Canton of, TX": "Texas",
        "Birch,WASHINGTON metro area": "Washington",
        "Cedar, tx-wa metro area": "Texas",
        "Dale, District of Columbia": "District of Columbia",
        "Elm, Washington Township, CA": "California",
        "Fir, wa, Texas Street": "Washington",
        "Texas, Canton": None,
        "Gum,": None,
    }
    df = feed(
        spark,
        [feed_row(region_name=name) for name in [*expected, "Known, TX", "Nation"]],
    )
    suggestions = values(
        find_unmatched_region_names(df, states), "region_name", "suggested_state"
    )
    assert dict(suggestions) == expected


def test_nulls_are_counted_per_column(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, None)], "a int, b string")
    assert values(count_nulls(df)) == [("a", 3, 0, True), ("b", 3, 2, False)]


def test_duplicate_keys_conflict_only_when_metrics_differ(spark):
    redelivered_row = feed_row(0, last_updated=datetime(2030, 1, 1))
    rows = [feed_row(0), redelivered_row, feed_row(1), feed_row(1, None), feed_row(2)]
    actual = values(
        find_key_conflicts(feed(spark, rows)),
        "row_count",
        "version_count",
        "conflicting",
    )
    assert actual == [(2, 1, False), (2, 2, True)]


def test_referential_integrity_reports_rename_fan_out_and_null_key_orphans(
    spark, states
):
    rows = [
        feed_row(0),
        feed_row(1, region_name="New, TX"),
        feed_row(2, region_id=None),
    ]
    assert values(
        check_referential_integrity(build_star_from_feed(feed(spark, rows), states))
    ) == [
        ("dim_region", 3, 1, 2, 5),
        ("dim_region_type", 3, 0, 0, 3),
        ("dim_state", 3, 0, 0, 3),
    ]


def test_profile_counts_only_finite_values(spark):
    df = feed(
        spark, [feed_row(price=price) for price in (1.0, 3.0, 5.0, math.inf, None)]
    )
    profile_df = profile_metrics_by_year(df).filter("metric_name = 'median_sale_price'")
    assert values(profile_df) == [(2024, "median_sale_price", 3, 2, 1, 5, 3, 2)]


def test_detects_interior_gaps_and_marks_series_stale_after_14_days(spark):
    weeks = {1: [0, 1, 4, 6], 2: [4], 3: [3]}
    df = feed(
        spark, [feed_row(week, region_id=key) for key in weeks for week in weeks[key]]
    )
    gaps = values(missing_weeks(df).drop("duration"))
    assert gaps == [(1, monday(2), monday(3), 2), (1, monday(5), monday(5), 1)]
    lags = values(check_freshness(df), "region_id", "days_behind", "is_stale")
    assert lags == [(1, 0, False), (2, 14, False), (3, 21, True)]


def test_delivery_summary(spark):
    rows = [
        delivered(0),
        delivered(0, 1, 0.0),
        delivered(0, region_id=None),
        delivered(0, 0, None),
    ]
    summary_df = summarise_deliveries(deliveries(spark, rows)).drop("delivered_at")
    assert values(summary_df) == [(4, 1, datetime(2024, 1, 14).date(), 1, 0.5)]


def test_published_yoy_change_reconciles_within_half_a_percentage_point(spark):
    published = {52: 0.1, 53: 0.1049, 54: 0.105, 55: None, 56: 0.1}
    rows = [feed_row(week, 100.0) for week in range(4)]
    rows += [
        feed_row(week, 110.0, median_sale_price_yoy=yoy)
        for week, yoy in published.items()
    ]
    actual = values(reconcile_price_change(feed(spark, rows)), "end_date", "agrees")
    assert [agrees for _, agrees in actual] == [True, True, False, None]


def test_window_is_reconciled_only_when_all_weeks_are_present(spark):
    rows = [
        feed_row(week, adjusted_average_homes_sold=float(week)) for week in range(5)
    ]
    for week, sales in enumerate([1.5, 2.6, 3.0]):
        rows.append(
            feed_row(week, duration="4 weeks", adjusted_average_homes_sold=sales)
        )
    actual = values(
        reconcile_windows(feed(spark, rows)), "weekly_mean", "weeks_found", "agrees"
    )
    assert actual == [(1.5, 4, True), (2.5, 4, False), (3, 3, None)]
