"""Brute-force checks for market comparisons that cannot be expressed in plain SQL."""

import numpy as np
import pandas as pd
import pytest

from housetide.markets import queries
from housetide.markets.affordability import compute_sales_weighted_medians
from housetide.markets.health import compute_health_scores
from housetide.markets.indexes import compute_national_index
from housetide.markets.sketches import (
    coverage,
    build_monthly_coverage_sketches,
    estimate_price_quantiles,
)
from housetide.plans.cleaning import clean
from housetide.series.weekly import weekly_prices
from tests.support import run_sql_definition, feed, feed_row, monday, settings, values


def read_valid_price_rows(tables_dir):
    pdf = pd.read_parquet(tables_dir / "market_lake.parquet").dropna(
        subset="period_begin"
    )
    return pdf[pdf.median_sale_price.between(0, np.inf, "neither")]


def test_national_index_matches_least_squares_solution(spark, damaged_tables):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        index = queries.mix_adjusted_price_index(spark, str(damaged_tables)).toPandas()
    index = index.sort_values("week_start")
    prices = run_sql_definition("weekly_prices", damaged_tables).to_pandas()
    week_dummies = pd.get_dummies(prices.week_start, dtype=float)
    design = np.hstack([week_dummies, pd.get_dummies(prices.region_id, dtype=float)])
    effects = np.linalg.lstsq(design, np.log(prices.price))[0][
        : len(week_dummies.columns)
    ]
    assert list(index.week_start) == list(week_dummies.columns)
    assert list(index.region_count) == list(week_dummies.sum())
    assert index.price_index.to_numpy() == pytest.approx(
        100 * np.exp(effects - effects[-1])
    )


def test_national_index_links_weeks_transitively_and_excludes_disconnected_weeks(spark):
    prices = {
        1: {0: 5.0, 1: 6.0},
        2: {2: 10.0, 3: 20.0},
        3: {3: 1e6, 4: 2e6},
        4: {4: 7.0},
    }
    rows = [
        feed_row(week, price, region_id=region)
        for region, history in prices.items()
        for week, price in history.items()
    ]
    assert values(compute_national_index(weekly_prices(feed(spark, rows)))) == [
        (monday(2), 1, pytest.approx(25)),
        (monday(3), 2, pytest.approx(50)),
        (monday(4), 2, 100),
    ]


def test_quantiles_are_within_rank_error_bound(spark, damaged_tables):
    pdf = read_valid_price_rows(damaged_tables)
    pdf = pdf[(pdf.duration == "1 weeks") & pdf.region_type.isin(["metro", "county"])]
    groups = pdf.groupby(["region_type", pdf.period_begin.dt.year]).median_sale_price
    estimates = queries.approx_price_quantiles(spark, str(damaged_tables)).collect()
    assert len(estimates) == groups.ngroups
    for estimate in estimates:
        prices = groups.get_group((estimate.region_type, estimate.period_year))
        assert estimate.value_count == len(prices)
        tolerance = 0.002 * len(prices) + 1
        for percentile in (10, 50, 90, 99):
            price = estimate[f"p{percentile}"]
            rank = percentile / 100 * len(prices)
            assert price in prices.values
            assert (
                (prices < price).sum() + 1 - tolerance
                <= rank
                <= (prices <= price).sum() + tolerance
            )


def test_quantiles_ignore_invalid_prices_in_small_sample(spark):
    rows = [
        feed_row(price=price)
        for price in (3.0, 1.0, 2.0, 2.0, 0.0, np.nan, np.inf, None)
    ]
    assert values(estimate_price_quantiles(feed(spark, rows))) == [
        ("metro", 2024, 4, 1, 2, 3, 3)
    ]


def test_coverage_estimates_are_within_tolerance_at_every_grain(spark, damaged_tables):
    pdf = read_valid_price_rows(damaged_tables).dropna(subset="region_id")
    groups = {("all", None): pdf}
    for grain, freq in {"month": "M", "year": "Y"}.items():
        for period, group in pdf.groupby(pdf.period_begin.dt.to_period(freq)):
            groups[grain, period.start_time.date()] = group
    estimates = queries.approx_region_coverage(spark, str(damaged_tables)).collect()
    assert len(estimates) == len(groups)
    for grain, start, row_count, region_count in estimates:
        assert row_count == len(groups[grain, start])
        assert region_count == pytest.approx(
            groups[grain, start].region_id.nunique(), rel=0.05, abs=2
        )


def test_coverage_deduplicates_regions_across_months_at_high_cardinality(spark):
    df = spark.range(100_000).selectExpr(
        "id % 50000 AS region_id",
        "make_timestamp_ntz(2024, 1 + id % 3, 1, 0, 0, 0) AS period_begin",
        "1D AS median_sale_price",
    )
    overall = (
        coverage(build_monthly_coverage_sketches(df)).where("grain = 'all'").first()
    )
    assert overall.region_estimate == pytest.approx(50_000, rel=0.05)


def test_weighted_median_compares_weights_exactly(spark, states):
    weights = {0: [0.1, 0.7, 0.8], 60: [0.1, 0.7, 0.800000001]}
    rows = [
        feed_row(first_week + price, price, adjusted_average_homes_sold=homes_sold)
        for first_week, sales in weights.items()
        for price, homes_sold in enumerate(sales, 1)
    ]
    medians_df = compute_sales_weighted_medians(clean(feed(spark, rows), states))
    assert values(medians_df, "period_year", "weighted_median") == [
        (2024, 2),
        (2025, 3),
    ]


def test_health_score_ranks_metros_ignores_outliers_and_weights_by_listings(
    spark, states
):
    def make_metro_rows(name, strength, listings=100, weeks=range(5)):
        metrics = {
            "median_sale_price_yoy": np.expm1(0.05 * strength),
            "weeks_of_supply": 20 / 2**strength,
            "median_days_on_market": 40 / 2**strength,
            "percent_active_listings_with_price_drops": (0.3 - 0.1 * strength) ** 2,
        }
        return [
            feed_row(week, region_name=name, active_listings=listings, **metrics)
            for week in weeks
        ]

    rows = [
        *make_metro_rows("Hot, TX", 1, listings=300),
        *make_metro_rows("Cold, TX", -1),
        *make_metro_rows("Mild, CA", 0),
    ]
    rows += [
        *make_metro_rows("Mild, CA", -6, weeks=[5]),
        feed_row(region_name="Silent, WA"),
    ]
    score_rows = compute_health_scores(clean(feed(spark, rows), states)).collect()
    scores = {row.region_name or row.state_name: row.health_score for row in score_rows}
    assert set(scores) == {"Hot", "Cold", "Mild", "Texas", "California"}
    assert 0 < scores["Cold"] < scores["Mild"] < scores["Hot"] < 100
    assert scores["Mild"] == pytest.approx(50)
    assert scores["Texas"] == pytest.approx(
        0.75 * scores["Hot"] + 0.25 * scores["Cold"]
    )


def test_health_scores_stay_in_range_on_dirty_data(spark, damaged_tables):
    scores = queries.market_health_score(spark, str(damaged_tables)).toPandas()
    assert scores.health_score.between(0, 100).all()
    assert not scores.duplicated(["period_year", "state_name", "region_name"]).any()
