"""Tests for rollups, price tiers and state metrics, with hand-computed expected results."""

from datetime import date

import pytest

from housetide.markets.affordability import assign_price_tiers
from housetide.markets.health import compute_monthly_balance
from housetide.markets.indexes import compute_chained_state_index
from housetide.markets.rollups import (
    roll_up_by_calendar,
    roll_up_by_geography,
    compare_counties_to_metros,
)
from housetide.plans.cleaning import clean
from tests.support import feed, feed_row, build_weekly_report, values


def metro(metro_id, week, price, state="TX", **overrides):
    return feed_row(
        week,
        price,
        region_id=metro_id,
        region_name=f"M{metro_id}, {state}",
        **overrides,
    )


def test_geography_rollup_computes_unweighted_and_sales_weighted_means(spark, states):
    metro_data = [(1, 100.0, "CA", 1.0), (2, 200.0, "WA", 3.0), (3, 600.0, "TX", 0.0)]
    rows = [
        metro(n, 0, price, state, adjusted_average_homes_sold=sales)
        for n, price, state, sales in metro_data
    ]
    rollup_df = roll_up_by_geography(clean(feed(spark, rows), states))
    top_levels_df = rollup_df.filter("geo_level IN ('nation', 'region')")
    assert rollup_df.count() == 1 + 2 + 2 + 3
    assert values(
        top_levels_df, "region", "row_count", "mean_price", "weighted_price"
    ) == [
        (None, 3, 300, 175),
        ("South", 1, 600, None),
        ("West", 2, 150, 175),
    ]


def test_calendar_rollup_assigns_weeks_by_start_date(spark, states):
    report_df = build_weekly_report(
        spark, states, [feed_row(4, 1.0), feed_row(5, 3.0), feed_row(13, 8.0)]
    )
    assert values(
        roll_up_by_calendar(report_df), "grain", "period_start", "mean_price"
    ) == [
        ("month", date(2024, 1, 1), 1),
        ("month", date(2024, 2, 1), 3),
        ("month", date(2024, 4, 1), 8),
        ("quarter", date(2024, 1, 1), 2),
        ("quarter", date(2024, 4, 1), 8),
        ("year", date(2024, 1, 1), 4),
    ]


def test_counties_are_compared_to_metros_by_state_and_week(spark, states):
    rows = [metro(1, 0, 100.0), metro(2, 0, 300.0), metro(1, 1, 100.0)]
    rows.append(metro(3, 0, 50.0, region_type="county"))
    comparison_df = compare_counties_to_metros(clean(feed(spark, rows), states))
    actual = values(comparison_df, "county_listings", "metro_listings", "price_factor")
    assert actual == [(0, 100, None), (100, 200, 0.25)]


def test_equal_prices_share_tier_and_previous_tier_requires_consecutive_years(
    spark, states
):
    rows = [
        metro(metro_id, 0, price)
        for metro_id, price in enumerate([1.0, 2.0, 2.0, 3.0, 4.0])
    ]
    tiers_df = assign_price_tiers(
        build_weekly_report(
            spark, states, [*rows, metro(4, 60, 9.0), metro(3, 110, 9.0)]
        )
    )
    actual = values(tiers_df, "period_year", "tier", "previous_tier")
    assert actual[:5] == [(2024, tier, None) for tier in (1, 2, 2, 4, 5)]
    assert actual[5:] == [(2025, 1, 5), (2026, 1, None)]


def test_market_is_balanced_from_17_to_26_weeks_of_supply_inclusive(spark, states):
    supplies = [16.9, 17.0, 26.0, 26.1, 0.0, None]
    rows = [
        metro(metro_id, 0, 1.0, weeks_of_supply=weeks)
        for metro_id, weeks in enumerate(supplies)
    ]
    (balance,) = values(compute_monthly_balance(clean(feed(spark, rows), states)))
    assert balance[2:6] == (1, 2, 1, 0.25)


def test_state_index_uses_only_metros_priced_in_consecutive_months(spark, states):
    rows = [metro(1, 0, 100.0), metro(1, 5, 400.0), metro(2, 0, 7.0), metro(2, 5, 7.0)]
    rows += [metro(3, 5, 1e6), metro(1, 14, 1.0)]
    index_rows = values(compute_chained_state_index(clean(feed(spark, rows), states)))
    assert [row[2] for row in index_rows] == [0, 2, 0]
    assert [row[4] for row in index_rows] == pytest.approx([100, 200, 200])
