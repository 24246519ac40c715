"""Tests for seasonal decomposition and regime detection on series with known components."""

import numpy as np
import pytest

from housetide.functions.dates import WEEKS_PER_YEAR
from housetide.series.regimes import detect_turning_points
from housetide.series.seasons import adjust_for_seasonality
from housetide.sources.inputs import Inputs
from tests.support import feed, feed_row, monday

WEEKS = np.arange(260)
SEASONALITY = np.sin(2 * np.pi * WEEKS / WEEKS_PER_YEAR)


def test_recovers_trend_and_seasonality_despite_outliers_and_gaps(spark):
    rng = np.random.default_rng(1)
    trend = 300_000 * np.exp(0.001 * WEEKS)
    price = trend * np.exp(0.05 * SEASONALITY + rng.normal(0, 0.01, len(WEEKS)))
    outlier_weeks = [0, 30, 31, 200, 259]
    price[outlier_weeks] *= 10
    observed_weeks = [
        week for week in range(260) if week % 9 != 5 and not 100 <= week < 125
    ]

    components = adjust_for_seasonality(
        feed(spark, [feed_row(week, price[week]) for week in observed_weeks])
    )
    components = (
        components.where("metric_name = 'price'").toPandas().sort_values("week_start")
    )
    assert components.trend.to_numpy() == pytest.approx(
        trend[observed_weeks], rel=0.015
    )
    assert (components.season / components.trend).to_numpy() == pytest.approx(
        0.05 * SEASONALITY[observed_weeks], abs=0.01
    )
    assert list(components.week_start[components.is_outlier]) == [
        monday(week) for week in outlier_weeks
    ]


def test_short_and_constant_series_have_trend_but_no_seasonality(spark):
    rows = [
        feed_row(week, region_id=length)
        for length in (1, 2, 3, 70)
        for week in range(length)
    ]
    components = adjust_for_seasonality(feed(spark, rows)).toPandas()
    assert components.metric_name.value_counts().to_dict() == {
        "price": 76,
        "listings": 76,
    }
    assert components.trend.to_numpy() == pytest.approx(components.value.to_numpy())
    assert not components.is_outlier.any()


def test_components_are_finite_and_sum_to_value_on_dirty_data(spark, damaged_tables):
    components = adjust_for_seasonality(
        Inputs(spark, str(damaged_tables)).lake()
    ).toPandas()
    assert not components.duplicated(["region_id", "metric_name", "week_start"]).any()
    assert np.allclose(
        components.trend + components.season + components.remainder, components.value
    )
    assert (components.adjusted_value >= 0).all()


def generate_market_rows(region_id, heat, price_heat=None):
    """Generate noisy, seasonal rows driven by ``heat``, the cumulative years of market heating."""
    noise = np.random.default_rng(region_id).normal(0, 0.01, (5, len(WEEKS)))
    price = 300_000 * np.exp(
        0.08 * (heat if price_heat is None else price_heat) + noise[0]
    )
    homes_sold, listings, days_on_market, price_drops = np.exp(
        np.outer([0.2, -0.2, -0.2, -0.2], heat) + noise[1:]
    )
    return [
        feed_row(
            week,
            price[week] * (1 + 0.05 * SEASONALITY[week]),
            region_id=region_id,
            adjusted_average_homes_sold=100
            * homes_sold[week]
            * (1 + 0.3 * SEASONALITY[week]),
            active_listings=int(1000 * listings[week]),
            median_days_on_market=40
            * days_on_market[week]
            * (1 - 0.2 * SEASONALITY[week]),
            percent_active_listings_with_price_drops=0.1 * price_drops[week],
        )
        for week in range(len(WEEKS))
    ]


def test_turning_point_requires_sustained_change_in_most_metrics(spark):
    boom_bust_boom = (
        np.interp(WEEKS, [0, 90, 180, 260], [0, 90, 0, 80]) / WEEKS_PER_YEAR
    )
    rows = [
        *generate_market_rows(1, boom_bust_boom),
        *generate_market_rows(2, heat=0 * WEEKS),
        *generate_market_rows(
            3, heat=WEEKS / WEEKS_PER_YEAR, price_heat=boom_bust_boom
        ),
        feed_row(region_id=4),
        feed_row(40, price=3e7, region_id=1),
    ]
    peak, trough = (
        detect_turning_points(feed(spark, rows)).orderBy("turn_week").collect()
    )
    assert (peak.region_id, peak.from_regime, peak.to_regime) == (
        1,
        "heating",
        "cooling",
    )
    assert (trough.region_id, trough.from_regime, trough.to_regime) == (
        1,
        "cooling",
        "heating",
    )
    assert monday(83) <= peak.turn_week <= monday(97)
    assert monday(173) <= trough.turn_week <= monday(187)
    assert peak.turn_week <= peak.confirmed_week
