"""Tests for smoothing, trends and episode detection, using short hand-computed time series."""

import pytest

from housetide.functions.dates import WEEKS_PER_YEAR
from housetide.series.episodes import (
    compute_max_drawdowns,
    detect_outliers,
    find_listing_streaks,
)
from housetide.series.growth import fit_growth_trends
from housetide.series.seasons import compute_monthly_profile
from housetide.series.smoothing import (
    exponential_smoothing,
    fill_gaps,
    compute_moving_averages,
)
from housetide.series.weekly import weekly_prices
from tests.support import feed, feed_row, in_many_parts, monday, values


def series(spark, *region_prices):
    """Build weekly prices from one iterable of (week, price) pairs per region, with IDs from 0."""
    rows = [
        feed_row(week, float(price), region_id=region_id)
        for region_id, prices in enumerate(region_prices)
        for week, price in prices
    ]
    return weekly_prices(feed(spark, rows))


def test_moving_average_window_uses_calendar_weeks(spark):
    averages_df = compute_moving_averages(
        series(spark, [(0, 10), (3, 20), (4, 60)]), spans=[4]
    )
    assert values(averages_df, "mean_4", "weeks_in_4") == [(10, 1), (15, 2), (40, 2)]


def test_interpolates_only_gaps_up_to_thirteen_weeks(spark):
    filled_df = fill_gaps(series(spark, [(0, 10), (14, 24), (29, 99)]))
    expected = [(monday(week), 10 + week, 0 < week < 14) for week in range(15)]
    assert values(filled_df.drop("region_id")) == [*expected, (monday(29), 99, False)]


def test_exponential_smoothing_tracks_level_and_trend(spark):
    smoothed_df = exponential_smoothing(
        series(spark, [(0, 100), (1, 200), (9, 100)]), 0.5, 0.5
    )
    actual = values(smoothed_df, "week_start", "smoothed_price", "next_price")
    assert [row[1:] for row in actual] == [(100, 100), (150, 175), (137.5, 143.75)]


def test_outlier_threshold_is_exclusive(spark):
    baseline = [(week, 300) for week in range(6)]
    region_prices = [[*baseline, (6, price)] for price in (450, 451, 200, 199)] + [
        [*baseline, (7, 900)]
    ]
    actual = values(
        detect_outliers(series(spark, *region_prices)),
        "price",
        "neighbour_count",
        "direction",
    )
    assert actual == [(199, 6, "low"), (451, 6, "high")]


def test_max_drawdown_spans_first_peak_to_recovery(spark):
    region_prices = [8, 7, 10, 10, 5, 9, 10, 12, 11], [4, 3], [1, 2]
    assert values(
        compute_max_drawdowns(series(spark, *map(enumerate, region_prices)))
    ) == [
        (0, monday(2), 10, monday(4), 5, 0.5, monday(6)),
        (1, monday(0), 4, monday(1), 3, 0.75, None),
    ]


def test_adjacent_streaks_share_reversal_week(spark):
    listings = [1, 2, 3, 4, 5, 4, 3, 2, 1, 1, 2, 3, 4, None, 5, 6]
    rows = [
        feed_row(week, active_listings=count) for week, count in enumerate(listings)
    ]
    assert values(find_listing_streaks(feed(spark, rows)).drop("region_id")) == [
        (monday(0), monday(4), "rising", 4, 1, 5),
        (monday(4), monday(8), "shrinking", 4, 5, 1),
    ]


def test_trend_fits_exponential_growth_exactly_and_requires_26_weeks(spark):
    doubling_prices = [(week, 100 * 2 ** (week / WEEKS_PER_YEAR)) for week in range(26)]
    (fit,) = values(
        fit_growth_trends(series(spark, doubling_prices, doubling_prices[1:]))
    )
    assert fit == pytest.approx((0, 26, 2, doubling_prices[-1][1], 0), abs=1e-9)


def test_unexplained_share_is_null_for_constant_price_across_partitions(
    spark, tmp_path
):
    prices_df = spark.range(400 * 300).selectExpr(
        "id % 400 AS region_id",
        "date_add(DATE '2018-01-01', int(id div 400 * 7)) AS week_start",
        "123456.789D + id % 400 * 1000.1D AS price",
    )
    with in_many_parts(prices_df, tmp_path) as partitioned_df:
        assert (
            values(fit_growth_trends(partitioned_df), "unexplained_share")
            == [(None,)] * 400
        )


def test_monthly_profile_excludes_years_below_min_weeks(spark):
    profile_df = compute_monthly_profile(
        series(spark, [(0, 1), (1, 3), (5, 8), (60, 9)]), min_weeks=3
    )
    assert values(profile_df.drop("region_id")) == [(1, 0.5, 2, 1), (2, 2, 1, 1)]
