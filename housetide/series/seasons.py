"""Seasonal-trend decomposition of regional time series."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    exp,
    expm1,
    month,
    year,
)

from housetide.functions.dates import WEEKS_PER_YEAR
from housetide.functions.numbers import non_negative_or_null, positive_or_null
from housetide.series.weekly import aggregate_by_region_week
from housetide.session import runs_in_tasks

_WEEKS_BETWEEN_KNOTS = 13
_HARMONICS = 3
# Penalties on trend curvature and seasonal coefficients, in units of one week's squared error.
_CURVATURE_PENALTY = 20.0
_SEASONAL_PENALTY = 1.0
_IRLS_ITERATIONS = 6
# Residuals beyond this multiple of the median absolute residual are flagged as outliers.
_OUTLIER_THRESHOLD = 6.0
_MIN_RESIDUAL_SCALE = 1e-3

_DECOMPOSITION_SCHEMA = (
    "region_id bigint, metric_name string, week_start date, week_no bigint, value double, "
    "log_trend double, log_season double, is_outlier boolean"
)


def compute_monthly_profile(prices: DataFrame, min_weeks: int = 40) -> DataFrame:
    """Compute the average ratio of price to annual mean price, by region and calendar month.

    Years with fewer than ``min_weeks`` weekly prices are excluded.
    """
    year_window = Window.partitionBy("region_id", "year")
    return (
        prices.repartition("region_id")
        .withColumn("year", year("week_start"))
        .withColumns(
            {
                "factor": col("price") / avg("price").over(year_window),
                "weeks_in_year": count("*").over(year_window),
            }
        )
        .filter(col("weeks_in_year") >= min_weeks)
        .groupBy("region_id", month("week_start").alias("month_no"))
        .agg(
            avg("factor").alias("seasonal_factor"),
            count("*").alias("week_count"),
            count_distinct("year").alias("year_count"),
        )
    )


def adjust_for_seasonality(feed: DataFrame) -> DataFrame:
    """Decompose each region's weekly price, listings and sales into additive components.

    ``adjusted_value`` is the value divided by its seasonal factor. ``remainder`` absorbs outliers.
    """
    aggregations = {
        "price": F.max(positive_or_null("median_sale_price")),
        "listings": F.max(non_negative_or_null("active_listings")),
        "homes_sold": F.max(non_negative_or_null("adjusted_average_homes_sold")),
    }
    return (
        decompose(aggregate_by_region_week(feed, **aggregations), list(aggregations))
        .withColumn("trend", expm1("log_trend"))
        .withColumn("season", exp("log_trend") * expm1("log_season"))
        .selectExpr(
            "region_id",
            "metric_name",
            "week_start",
            "value",
            "trend",
            "season",
            "value - trend - season AS remainder",
            "value / exp(log_season) AS adjusted_value",
            "is_outlier",
        )
    )


def decompose(weekly_metrics: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return the trend and seasonal components of ``ln(1 + value)`` per region, metric and week.

    Both are fitted jointly by penalised regression: a piecewise linear trend with quarterly knots,
    and annual Fourier terms for seasonality. Regression handles irregular series, so gaps are not
    filled, and iterative reweighting suppresses the influence of outliers. Series with less than
    a year of observations get no seasonal component.
    """

    def decompose_region(region: pa.Table) -> pa.Table:
        sorted_region = region.sort_by("week_no")
        return pa.concat_tables(
            _decompose_metric(sorted_region, metric) for metric in metrics
        )

    return weekly_metrics.groupBy("region_id").applyInArrow(
        decompose_region, _DECOMPOSITION_SCHEMA
    )


@runs_in_tasks
def _decompose_metric(region: pa.Table, metric: str) -> pa.Table:
    rows = region.filter(region[metric].is_valid())
    values = rows[metric].to_numpy().astype(float)
    log_values = np.log1p(values)
    if len(values) < 3:
        trend = log_values
        seasonal = np.zeros(len(values))
        is_outlier = np.zeros(len(values), bool)
    else:
        trend, seasonal, is_outlier = _robust_fit(
            rows["week_no"].to_numpy(), log_values
        )
    return pa.table(
        {
            "region_id": rows["region_id"],
            "metric_name": pa.repeat(metric, len(values)),
            "week_start": rows["week_start"],
            "week_no": rows["week_no"],
            "value": values,
            "log_trend": trend,
            "log_season": seasonal,
            "is_outlier": is_outlier,
        }
    )


def _robust_fit(
    weeks: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    trend_basis, curvature = _trend_basis(weeks)
    design = np.hstack([trend_basis, _season_basis(weeks)])
    n_knots = trend_basis.shape[1]
    penalty = _SEASONAL_PENALTY * np.eye(design.shape[1])
    penalty[:n_knots, :n_knots] = _CURVATURE_PENALTY * curvature.T @ curvature

    weights = np.ones(len(weeks))
    for _ in range(_IRLS_ITERATIONS):
        weighted_design_t = design.T * weights
        coefs = np.linalg.solve(
            weighted_design_t @ design + penalty, weighted_design_t @ values
        )
        residuals = np.abs(values - design @ coefs)
        residuals /= _OUTLIER_THRESHOLD * max(np.median(residuals), _MIN_RESIDUAL_SCALE)
        weights = 1 / (1 + (2 * residuals) ** 2)
    return (
        trend_basis @ coefs[:n_knots],
        design[:, n_knots:] @ coefs[n_knots:],
        residuals > 1,
    )


def _trend_basis(weeks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a linear spline basis with knots at observed weeks, and its slope-change matrix."""
    knot_indices = np.linspace(
        0, len(weeks) - 1, len(weeks) // _WEEKS_BETWEEN_KNOTS + 2
    )
    knots = weeks[knot_indices.round().astype(int)]
    fractional_indices = np.interp(weeks, knots, np.arange(len(knots)))
    basis = np.maximum(
        1 - np.abs(fractional_indices[:, None] - np.arange(len(knots))), 0
    )
    slopes = (
        np.diff(np.eye(len(knots)), axis=0)
        * (_WEEKS_BETWEEN_KNOTS / np.diff(knots))[:, None]
    )
    return basis, np.diff(slopes, axis=0)


def _season_basis(weeks: np.ndarray) -> np.ndarray:
    n_harmonics = _HARMONICS if len(weeks) >= WEEKS_PER_YEAR else 0
    angles = 2 * np.pi / WEEKS_PER_YEAR * np.outer(weeks, np.arange(1, n_harmonics + 1))
    return np.hstack([np.sin(angles), np.cos(angles)])
