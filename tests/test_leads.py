"""Tests for lead-lag correlations, using synthetic series with a known relationship."""

import random

import numpy as np
import pytest

from housetide.series.leads import compute_lead_correlations
from tests.support import feed, feed_row, in_many_parts

LEAD_WEEKS = 3
WEEKS = [week for week in range(30) if week != 11]
REGIONS = range(5)


def supply(region, week):
    return random.Random(f"{region} {week}").uniform(-1, 1)


def price(region, week):
    return -0.5 * supply(region, week - LEAD_WEEKS)


@pytest.fixture(scope="module")
def found(spark, tmp_path_factory):
    rows = [
        feed_row(
            week,
            region_id=region,
            median_sale_price_yoy=price(region, week),
            weeks_of_supply_yoy=supply(region, week),
            age_of_inventory_yoy=0.057,
        )
        for region in REGIONS
        for week in WEEKS
    ]
    ignored_rows = [
        feed_row(5, region_id=0, weeks_of_supply_yoy=float("nan")),
        feed_row(
            5, region_id=0, weeks_of_supply_yoy=-9.0, median_sale_price_yoy=float("inf")
        ),
        feed_row(5, region_id=0, duration="4 weeks", weeks_of_supply_yoy=9.0),
        feed_row(5, region_id=None, weeks_of_supply_yoy=9.0, median_sale_price_yoy=9.0),
    ]
    tmp_dir = tmp_path_factory.mktemp("leads")
    with in_many_parts(
        feed(spark, rows + rows[:9] + ignored_rows), tmp_dir
    ) as partitioned_df:
        result = compute_lead_correlations(partitioned_df).collect()
    return {(row.metric_name, row.lead_weeks): row for row in result}


def test_detects_known_lead_and_correlation_sign(found):
    assert [key for key, row in found.items() if row.is_strongest] == [
        ("weeks_of_supply", LEAD_WEEKS)
    ]
    assert found["weeks_of_supply", LEAD_WEEKS].correlation == pytest.approx(-1)


@pytest.mark.parametrize("lead", [0, 1, 12, 29])
def test_pairs_are_aligned_by_calendar_week_and_pooled_across_regions(found, lead):
    weeks = [week for week in WEEKS if week + lead in WEEKS]
    pairs = [
        (supply(region, week), price(region, week + lead))
        for region in REGIONS
        for week in weeks
    ]
    row = found["weeks_of_supply", lead]
    assert row.pair_count == len(pairs)
    assert row.correlation == pytest.approx(np.corrcoef(*zip(*pairs))[0, 1])


def test_constant_and_missing_metrics_return_rows_with_null_correlation(found):
    assert len(found) == 15 * 53
    assert found["age_of_inventory", 0][2:] == (len(WEEKS) * len(REGIONS), None, False)
    assert (
        found["active_listings", 0][2:]
        == found["weeks_of_supply", 30][2:]
        == (0, None, False)
    )


def test_correlation_ties_are_broken_by_shortest_lead(spark):
    linear_rows = [
        feed_row(week, median_sale_price_yoy=0.1 * week, active_listings_yoy=0.3 * week)
        for week in range(9)
    ]
    (strongest,) = (
        compute_lead_correlations(feed(spark, linear_rows))
        .filter("is_strongest")
        .collect()
    )
    assert strongest[:2] == ("active_listings", 0)
