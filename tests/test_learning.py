"""Tests for model accuracy on held-out data and for data leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from housetide.learning import queries
from housetide.learning.bargaining import estimate_sale_to_list_effects
from housetide.learning.forecast import forecast_prices
from housetide.learning.imputation import estimate_prices
from housetide.learning.risk import predict_fall_probabilities
from housetide.learning.segments import SEGMENT_FEATURES, segment_regions
from housetide.series.weekly import weekly_prices
from housetide.sources.inputs import Inputs
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    feed,
    feed_row,
    in_many_parts,
    monday,
    values,
)

CUTOFF_DATE = date(2025, 12, 8)
SPLIT_DATE = date(2025, 6, 2)


def with_prices_tripled(spark, tables_dir, condition):
    price = col("median_sale_price")
    modified_price = when(expr(condition), 3 * price).otherwise(price)
    return (
        Inputs(spark, str(tables_dir))
        .lake()
        .withColumn("median_sale_price", modified_price)
    )


def test_forecast_beats_naive_baseline_without_leakage(spark, sample_tables):
    result_df = queries.price_forecast(spark, str(sample_tables))
    forecasts = result_df.toPandas()
    labelled = forecasts.dropna()
    errors = np.log(
        labelled[["forecast_price", "naive_price"]].div(labelled.actual_price, axis=0)
    )
    assert len(labelled) >= 300
    assert errors.forecast_price.abs().mean() < 0.9 * errors.naive_price.abs().mean()

    prices = (
        run_sql_definition("weekly_prices", sample_tables)
        .to_pandas()
        .sort_values("week_start")
    )
    history = (
        prices[prices.week_start <= CUTOFF_DATE]
        .groupby("region_id")
        .price.agg(["size", "last"])
    )
    expected = history[history["size"] >= 26]["last"].items()
    assert values(result_df, "region_id", "naive_price", "horizon") == [
        (region, price, horizon)
        for region, price in expected
        for horizon in range(1, 9)
    ]
    assert labelled.merge(prices).eval("price == actual_price").all()

    perturbed_df = with_prices_tripled(
        spark, sample_tables, "period_begin >= '2025-12-15'"
    )
    rerun_df = forecast_prices(weekly_prices(perturbed_df), CUTOFF_DATE).drop(
        "actual_price"
    )
    assert_same_rows(rerun_df.toArrow(), result_df.drop("actual_price").toArrow())


def test_forecast_is_flat_for_constant_price(spark):
    rows = [feed_row(week) for week in range(30)] + [feed_row(3, region_id=11)]
    forecasts_df = forecast_prices(
        weekly_prices(feed(spark, rows)), monday(40), horizons=2
    )
    assert values(forecasts_df) == [
        (10, horizon, monday(40 + horizon), 300_000, None, pytest.approx(300_000))
        for horizon in (1, 2)
    ]


def test_fall_risk_ranks_positives_higher_without_leakage(spark, sample_tables):
    result_df = queries.price_fall_risk(spark, str(sample_tables))
    scored = result_df.toPandas()
    positives, negatives = (
        scored.fall_probability[scored.fell == label].to_numpy() for label in (1, 0)
    )
    assert scored.fall_probability.between(0, 1).all()
    assert (positives[:, None] > negatives).mean() > 0.7

    prices = run_sql_definition("weekly_prices", sample_tables).to_pandas()
    future = prices.assign(week_start=prices.week_start - pd.Timedelta(weeks=12))
    pairs = prices[prices.week_start >= SPLIT_DATE].merge(
        future, on=["region_id", "week_start"]
    )
    expected = zip(pairs.region_id, pairs.week_start, pairs.price_y < pairs.price_x)
    assert values(result_df, "region_id", "week_start", "fell") == sorted(expected)

    perturbed_df = with_prices_tripled(
        spark, sample_tables, "period_begin >= '2025-06-09'"
    )
    rerun_scores, original_scores = (
        df.where(col("week_start") == SPLIT_DATE).drop("fell").toArrow()
        for df in (predict_fall_probabilities(perturbed_df, SPLIT_DATE), result_df)
    )
    assert_same_rows(rerun_scores, original_scores)


@pytest.mark.parametrize(("split_week", "probability"), [(0, 0.5), (30, 0.0)])
def test_fall_risk_handles_empty_or_all_negative_training_set(
    spark, split_week, probability
):
    rising_prices_df = feed(spark, [feed_row(week, 100.0 + week) for week in range(50)])
    scored_df = predict_fall_probabilities(rising_prices_df, monday(split_week))
    assert set(values(scored_df, "fall_probability")) == {(probability,)}


def test_imputation_beats_listing_price_baseline_without_leakage(spark, damaged_tables):
    result_df = queries.impute_sale_price(spark, str(damaged_tables))
    estimates = result_df.toPandas()
    predictions = estimates[["estimated_price", "median_new_listing_price"]]
    errors = (predictions.div(estimates.actual_price, axis=0) - 1).abs().median()
    assert errors.estimated_price < 0.5 * errors.median_new_listing_price
    assert estimates.estimated_price.between(0, np.inf, "neither").all()

    pdf = pd.read_parquet(damaged_tables / "market_lake.parquet").dropna(
        subset="period_begin"
    )
    pdf = pdf[pdf.median_new_listing_price.between(0, np.inf, "neither")]
    has_valid_price = pdf.median_sale_price.between(0, np.inf, "neither")
    assert estimates.actual_price.isna().sum() == (~has_valid_price).sum()
    assert (
        estimates.actual_price.count()
        == (has_valid_price & (pdf.period_begin.dt.day <= 3)).sum()
    )

    rerun_df = estimate_prices(
        with_prices_tripled(spark, damaged_tables, "day(period_begin) <= 3")
    )
    assert_same_rows(
        rerun_df.drop("actual_price").toArrow(),
        result_df.drop("actual_price").toArrow(),
    )


def test_imputation_learns_region_offsets_with_only_listing_prices(spark):
    def make_row(region_id, week, price):
        return feed_row(
            week, price, region_id=region_id, median_new_listing_price=100.0
        )

    rows = [make_row(1, 1, 120.0), make_row(None, 1, 100 / 1.2)] * 200
    rows += [
        make_row(1, 2, np.nan),
        make_row(None, 2, 0.0),
        make_row(3, 2, None),
        feed_row(2, None),
    ]
    assert values(
        estimate_prices(feed(spark, rows)), "region_id", "estimated_price"
    ) == [
        (None, pytest.approx(100 / 1.2, rel=0.01)),
        (1, pytest.approx(120, rel=0.01)),
        (3, pytest.approx(100)),
    ]


def test_segments_are_compact_and_ordered_by_price(spark, damaged_tables):
    regions = queries.market_segments(spark, str(damaged_tables)).toPandas()
    log_features = np.log(regions[list(SEGMENT_FEATURES)])
    z_scores = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = z_scores.groupby(regions.segment).mean()
    squared_distances = (
        (z_scores.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids.mean_price.is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) == regions.segment).mean() >= 0.95
    assert squared_distances[regions.index, regions.segment].sum() <= z_scores.size / 2


@pytest.mark.parametrize("kinds", [1, 5])
def test_distinct_feature_vectors_get_own_segment_regardless_of_frequency(spark, kinds):
    features = {
        "median_days_on_market": 30.0,
        "percent_active_listings_with_price_drops": 0.1,
    }
    rows = [
        feed_row(0, 1e5 * min(n, kinds), region_id=n, **features) for n in range(1, 40)
    ]
    segments = values(segment_regions(feed(spark, rows)), "region_id", "segment")
    assert segments == [(n, min(n, kinds) - 1) for n in range(1, 40)]


def test_sale_to_list_effects_match_numpy(spark, damaged_tables):
    price_drops_col = "percent_active_listings_with_price_drops"
    predictors = ["median_days_on_market", "weeks_of_supply", price_drops_col]
    pdf = pd.read_parquet(damaged_tables / "market_lake.parquet")
    is_finite = np.isfinite(pdf[[*predictors, "average_sale_to_list_ratio"]]).all(
        axis=1
    )
    pdf = pdf[
        is_finite & (pdf.duration == "1 weeks") & pdf[price_drops_col].between(0, 1)
    ]
    fits = values(queries.sale_to_list_drivers(spark, str(damaged_tables)))
    assert [fit[0] for fit in fits] == ["county", "metro"]
    for region_type, *fit in fits:
        group = pdf[pdf.region_type == region_type]
        design = np.column_stack([np.ones(len(group)), group[predictors]])
        coefficients, (rss,), *_ = np.linalg.lstsq(
            design, group.average_sale_to_list_ratio
        )
        assert fit == pytest.approx(
            [len(group), *coefficients, np.sqrt(rss / len(group))]
        )


def test_constant_predictor_has_zero_coefficient_on_partitioned_input(spark, tmp_path):
    days, supply, noise = np.random.default_rng(3).uniform(1, 50, (3, 3001))
    ratio = 1 - 0.001 * days + 0.001 * noise
    rows = [
        feed_row(
            median_days_on_market=metrics[0],
            weeks_of_supply=metrics[1],
            average_sale_to_list_ratio=metrics[2],
            percent_active_listings_with_price_drops=0.057,
        )
        for metrics in zip(days, supply, ratio)
    ]
    with in_many_parts(feed(spark, rows), tmp_path) as partitioned_df:
        fit = estimate_sale_to_list_effects(partitioned_df).first()
    coefficients, (rss,), *_ = np.linalg.lstsq(
        np.c_[np.ones(len(rows)), days, supply], ratio
    )
    assert fit[2:] == pytest.approx([*coefficients, 0, np.sqrt(rss / len(rows))])


def test_constant_features_do_not_affect_segments(spark, tmp_path):
    constants = {
        "median_days_on_market": 30.1,
        "percent_active_listings_with_price_drops": 0.1,
    }
    rows = [
        feed_row(week, 1e5 * 2 ** (region % 5), region_id=region, **constants)
        for region in range(300)
        for week in range(1 + region % 37)
    ]
    with in_many_parts(feed(spark, rows), tmp_path) as partitioned_df:
        segments = values(segment_regions(partitioned_df), "region_id", "segment")
    assert segments == [(region, region % 5) for region in range(300)]
