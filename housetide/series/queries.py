"""Per-region time-series queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from housetide.series import episodes, growth, leads, regimes, seasons, smoothing
from housetide.series.weekly import weekly_prices
from housetide.sources.inputs import Inputs


def price_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly prices with their trailing 4-, 12- and 52-week moving averages."""
    return smoothing.compute_moving_averages(_load_weekly_prices(spark, data_dir))


def fill_weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly prices with gaps of up to 13 weeks filled by interpolation."""
    return smoothing.fill_gaps(_load_weekly_prices(spark, data_dir))


def price_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly prices with their exponentially smoothed level and one-week-ahead forecast."""
    return smoothing.exponential_smoothing(_load_weekly_prices(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly prices that are outliers relative to the median of the surrounding weeks."""
    return episodes.detect_outliers(_load_weekly_prices(spark, data_dir))


def price_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's maximum price drawdown and recovery week."""
    return episodes.compute_max_drawdowns(_load_weekly_prices(spark, data_dir))


def listing_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of at least four weekly increases or decreases in active listings."""
    return episodes.find_listing_streaks(Inputs(spark, data_dir).lake())


def price_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's annual price growth and the trend's goodness of fit."""
    return growth.fit_growth_trends(_load_weekly_prices(spark, data_dir))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's monthly price seasonality relative to its annual level."""
    return seasons.compute_monthly_profile(_load_weekly_prices(spark, data_dir))


def seasonally_adjusted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose weekly price, listings and sales into trend, seasonal and residual components."""
    return seasons.adjust_for_seasonality(Inputs(spark, data_dir).lake())


def market_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks when each region switched between heating and cooling market regimes."""
    return regimes.detect_turning_points(Inputs(spark, data_dir).lake())


def leading_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each metric's year-over-year change with that of sale prices 0-52 weeks later."""
    return leads.compute_lead_correlations(Inputs(spark, data_dir).lake())


def _load_weekly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_prices(Inputs(spark, data_dir).lake())
