"""Tests for dashboard views, using small reports with hand-computed expected values."""

import pytest

from housetide.dashboard.selections import (
    pivot_by_metro,
    filter_report,
    apply_selections,
    build_comparison_series,
)
from housetide.dashboard.summaries import (
    rank_metros,
    rank_states,
    summarize_states,
    summarize_weekly_state_ranks,
)
from housetide.dashboard.trends import (
    compute_top_metro_trends,
    compare_listings_to_peers,
    compute_long_run_change,
    compute_weekly_trends,
)
from housetide.sources.inputs import SELECTION_SCHEMA
from tests.support import (
    executed_plan,
    feed_row,
    monday,
    build_weekly_report,
    settings,
    values,
)

PRICE_COLUMN = "avg_median_sale_price"


@pytest.fixture(scope="module")
def report(spark, states):
    prices = {
        "Alder, TX": [1.0, 2.0, 3.0],
        "Alder, CA": [1.99999],
        "Birch, CA": [5.0, 7.0],
    }
    rows = [
        feed_row(week, price, region_id=region_id, region_name=name)
        for region_id, (name, series) in enumerate(prices.items())
        for week, price in enumerate(series)
    ]
    return build_weekly_report(spark, states, rows)


def test_date_filter_is_inclusive_and_pushed_down(spark, report):
    assert filter_report(report).count() == 6
    filtered_df = filter_report(report, ["Texas"], ["Alder"], monday(1), monday(2))
    assert values(filtered_df, PRICE_COLUMN) == [(2,), (3,)]
    with settings(spark, {"spark.sql.maxMetadataStringLength": "4000"}):
        assert "LessThan(period_begin" in executed_plan(filtered_df)


def test_pivot_distinguishes_same_name_metros_by_state(report):
    pivoted_df = pivot_by_metro(
        report, [("Birch", "California"), ("Alder", "Texas")], PRICE_COLUMN
    )
    assert pivoted_df.columns == ["period_begin", "Birch, California", "Alder, Texas"]
    assert [row[1:] for row in values(pivoted_df)] == [(5, 1), (7, 2), (None, 3)]


def test_means_tied_at_four_decimals_are_ranked_by_name(report):
    ranked_df = rank_metros(report, [PRICE_COLUMN], count=2)
    assert values(ranked_df, "rank_no", "region_name", "state_name") == [
        (1, "Birch", "California"),
        (2, "Alder", "California"),
    ]


def test_saved_selections_handle_list_and_date_range_edge_cases(spark, report):
    selections = [
        (1, None, [], None, None, None),
        (2, ["Texas", "Texas", None], None, monday(2), None, None),
        (3, ["California"], ["Alder", "birch"], None, None, None),
        (4, None, None, monday(2), monday(1), None),
        (5, [None], None, None, None, None),
        (6, None, [None, None], None, None, None),
    ]
    result_df = apply_selections(
        report, spark.createDataFrame(selections, SELECTION_SCHEMA)
    )
    assert values(result_df.groupBy("filter_id").count()) == [(1, 6), (2, 1), (3, 1)]


def test_comparison_series_has_one_column_per_selected_metro(spark, report):
    selections = [
        (1, None, ["Birch", None, "Alder", "Fourth"], monday(1), None, PRICE_COLUMN),
        (2, None, ["Birch"], None, None, PRICE_COLUMN),
    ]
    result_df = build_comparison_series(
        report, spark.createDataFrame(selections, SELECTION_SCHEMA)
    )
    assert [row[3:] for row in values(result_df)] == [(7, None, 2), (None, None, 3)]


def test_state_aggregates_average_report_rows(report):
    summary = values(
        summarize_states(report),
        "state_name",
        "report_rows",
        "metro_count",
        PRICE_COLUMN,
    )
    assert summary == [
        ("California", 3, 2, pytest.approx(13.99999 / 3)),
        ("Texas", 3, 1, 2),
    ]
    assert values(rank_states(report, [PRICE_COLUMN], 1), "state_name") == [
        ("California",)
    ]
    trends = values(
        compute_weekly_trends(report), "state_name", "period_begin", PRICE_COLUMN
    )
    assert [row[2] for row in trends] == pytest.approx([3.499995, 7, 1, 2, 3])


def test_tied_states_share_best_weekly_rank(report):
    ranks_df = summarize_weekly_state_ranks(
        report, [PRICE_COLUMN, "avg_active_listings"]
    ).filter("state_name = 'Texas'")
    assert [row[2:] for row in values(ranks_df)] == [(3, 3, 3, 1), (3, 1, 3, 5 / 3)]


def test_trends_include_only_top_metros(report):
    actual = values(
        compute_top_metro_trends(report, count=1),
        "rank_no",
        "region_name",
        PRICE_COLUMN,
    )
    assert actual == [(1, "Birch", 5), (1, "Birch", 7)]


def test_long_run_change_compares_first_and_last_years_with_valid_prices(spark, states):
    prices = {0: 90.0, 1: 110.0, 60: 1.0, 110: 400.0, 170: 0.0}
    report_df = build_weekly_report(
        spark, states, [feed_row(*row) for row in prices.items()]
    )
    assert [row[3:] for row in values(compute_long_run_change(report_df))] == [
        (2024, 2026, 100, 400, 4, 2)
    ]


def test_peer_group_uses_prior_year_size_band_and_excludes_self(spark, states):
    listings = {"A": (100, 150), "B": (300, 300), "C": (999, 999), "D": (99, 198)}
    rows = [
        feed_row(
            week, region_id=ord(name), region_name=f"{name}, TX", active_listings=count
        )
        for name, counts in listings.items()
        for week, count in zip((2, 54), counts)
    ]
    peers_df = compare_listings_to_peers(build_weekly_report(spark, states, rows))
    actual = values(
        peers_df, "region_name", "size_band", "peer_count", "relative_factor"
    )
    assert (actual[0], actual[3]) == (("A", "medium", 2, 1.5), ("D", "small", 0, None))
