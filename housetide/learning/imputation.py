"""Impute missing sale prices from a row's other metrics."""

import logging

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, dayofmonth, exp, lit

from housetide.functions.keys import all_not_null
from housetide.functions.numbers import clamp, is_positive, positive_or_null
from housetide.learning.linear import fit_linear_score, with_features
from housetide.operators.joins import null_safe_join

log = logging.getLogger(__name__)

_PREDICTOR_COLUMNS = (
    "median_sale_ppsf",
    "median_pending_sqft",
    "median_new_listing_ppsf",
    "average_sale_to_list_ratio",
)
# Three independent proxies for ln(sale price / asking price).
_BASE_FEATURES = {
    "by_area": "ln(median_sale_ppsf * median_pending_sqft / median_new_listing_price)",
    "by_ppsf": "ln(median_sale_ppsf / median_new_listing_ppsf)",
    "by_ratio": "ln(average_sale_to_list_ratio)",
}
_FEATURES = _BASE_FEATURES | {
    f"lacks_{name}": f"{expr} IS NULL" for name, expr in _BASE_FEATURES.items()
}
# Log price ratios of larger magnitude are treated as feed errors and clamped.
_MAX_LOG_RATIO = 0.5
# Each region's offset is shrunk toward zero as if it had this many extra zero-residual rows.
_PRIOR_ROWS = 10


def estimate_prices(feed: DataFrame, held_out_days: int = 3) -> DataFrame:
    """Impute each missing sale price as the asking price times a predicted ratio.

    A single regression is fitted across all regions, then adjusted by each region's shrunk mean
    residual. Priced rows whose period begins in the first ``held_out_days`` of a month are held out
    of training and returned with both an estimate and their ``actual_price`` for evaluation.
    """
    cleaned_predictors = {name: positive_or_null(name) for name in _PREDICTOR_COLUMNS}
    df = feed.filter(
        all_not_null("period_begin") & is_positive("median_new_listing_price")
    )
    df = df.withColumns(
        cleaned_predictors | {"actual_price": positive_or_null("median_sale_price")}
    )
    df = with_features(df, _FEATURES, _MAX_LOG_RATIO)

    is_training = all_not_null("actual_price") & (
        dayofmonth("period_begin") > held_out_days
    )
    actual_log_ratio = clamp(
        F.expr("ln(actual_price) - ln(median_new_listing_price)"), _MAX_LOG_RATIO
    )
    examples = df.filter(is_training).withColumn("label", actual_log_ratio)
    predicted_log_ratio = fit_linear_score(
        LinearRegression(solver="normal", regParam=1e-4), examples, _FEATURES
    )
    offsets = examples.groupBy("region_id").agg(
        (F.sum(col("label") - predicted_log_ratio) / (count("*") + _PRIOR_ROWS)).alias(
            "offset"
        )
    )

    adjusted_log_ratio = predicted_log_ratio + coalesce("offset", lit(0.0))
    return null_safe_join(
        df.filter(~is_training), offsets, ["region_id"], "left"
    ).select(
        "period_begin",
        "period_end",
        "region_id",
        "duration",
        "median_new_listing_price",
        "actual_price",
        (col("median_new_listing_price") * exp(adjusted_log_ratio)).alias(
            "estimated_price"
        ),
    )


def report_errors(estimates: DataFrame) -> Row:
    """Log and return the held-out median relative error of the model and asking-price baseline."""
    errors = estimates.selectExpr(
        "count(actual_price) AS compared",
        "percentile_approx(abs(estimated_price / actual_price - 1), 0.5) AS model",
        "percentile_approx(abs(median_new_listing_price / actual_price - 1), 0.5) AS asking_price",
    ).first()
    log.info("Error over %d held-out prices: model %s, asking price %s", *errors)
    return errors
