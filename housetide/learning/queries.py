"""Queries that train and evaluate the models on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from housetide.learning import bargaining, forecast, imputation, risk, segments
from housetide.series.weekly import weekly_prices
from housetide.sources.inputs import Inputs
from housetide.sources.scratch import materialize


def sale_to_list_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the sale-to-list ratio on days on market, supply and price drops."""
    return bargaining.estimate_sale_to_list_effects(Inputs(spark, data_dir).lake())


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regions into five segments by price, listings, days on market and price drops."""
    return segments.segment_regions(Inputs(spark, data_dir).lake())


def price_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 12, 8)
) -> DataFrame:
    """Forecast each region's price for eight weeks after ``cutoff``, with a no-change baseline."""
    prices = weekly_prices(Inputs(spark, data_dir).lake())
    forecasts = materialize(forecast.forecast_prices(prices, cutoff))
    forecast.report_errors(forecasts)
    return forecasts


def price_fall_risk(
    spark: SparkSession, data_dir: str, split_date: date = date(2025, 6, 2)
) -> DataFrame:
    """Predict the probability of a lower price in twelve weeks, per week from ``split_date`` on."""
    predictions = risk.predict_fall_probabilities(
        Inputs(spark, data_dir).lake(), split_date
    )
    risk.report_auc(predictions)
    return predictions


def impute_sale_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing sale prices, and estimate held-out prices for evaluation."""
    estimates = materialize(imputation.estimate_prices(Inputs(spark, data_dir).lake()))
    imputation.report_errors(estimates)
    return estimates
