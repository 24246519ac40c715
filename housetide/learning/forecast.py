"""Forecast each region's sale price a few weeks ahead."""

import logging
from datetime import date, timedelta

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    datediff,
    exp,
    explode,
    expr,
    lead,
    lit,
    row_number,
    struct,
)

from housetide.functions.numbers import clamp
from housetide.learning.features import with_price_history, yearly_angle
from housetide.learning.linear import fit_linear_score, with_features
from housetide.series.weekly import region_week_window
from housetide.sources.scratch import materialize

log = logging.getLogger(__name__)

_ORIGIN_WEEK_ANGLE = yearly_angle("week_no")
_TARGET_WEEK_ANGLE = yearly_angle("week_no + ahead")

# Predictors of the change from the current level to the log price ``ahead`` weeks later.
_FEATURES = {
    "latest_move": "log_price - level",
    "quarter_move": "level - quarter_level",
    "drift": "(level - year_level) * ahead / 26",
    "years_ahead": "ahead / 52",
    "season_sine": f"(sin({_TARGET_WEEK_ANGLE}) - sin({_ORIGIN_WEEK_ANGLE})) / 8",
    "season_cosine": f"(cos({_TARGET_WEEK_ANGLE}) - cos({_ORIGIN_WEEK_ANGLE})) / 8",
}
# Larger changes in log price are treated as feed errors and clamped.
_MAX_LOG_CHANGE = 0.25


def forecast_prices(
    prices: DataFrame, cutoff: date, horizons: int = 8, min_weeks: int = 26
) -> DataFrame:
    """Return forecast, last observed and actual prices for the weeks after the ``cutoff`` week.

    Weekly medians are noisy, so each forecast starts from a rolling median. A single model, pooled
    over all regions, weeks and horizons up to the cutoff, adjusts it for momentum and seasonality.
    """
    cutoff -= timedelta(days=cutoff.weekday())
    history = with_price_history(prices.filter(col("week_start") <= cutoff))
    future_prices = collect_list(struct("week_no", "log_price"))
    history = materialize(
        history.withColumns(
            {
                "following": future_prices.over(
                    region_week_window().rangeBetween(1, horizons)
                ),
                "weeks_known": row_number().over(region_week_window()),
                "is_latest": lead("week_no").over(region_week_window()).isNull(),
            }
        )
    )
    examples = history.withColumn("outcome", explode("following")).withColumns(
        {
            "ahead": expr("outcome.week_no - week_no"),
            "label": clamp(expr("outcome.log_price - level"), _MAX_LOG_CHANGE),
        }
    )
    estimator = LinearRegression(solver="normal", regParam=1e-3)
    predicted_change = fit_linear_score(
        estimator, with_features(examples, _FEATURES, _MAX_LOG_CHANGE), _FEATURES
    )

    target_week = date_add(lit(cutoff), 7 * col("horizon"))
    origins = (
        history.filter(f"is_latest AND weeks_known >= {min_weeks}")
        .withColumn("horizon", expr(f"explode(sequence(1, {horizons}))"))
        .withColumn("ahead", datediff(target_week, "week_start") / 7)
    )
    forecasts = with_features(origins, _FEATURES, _MAX_LOG_CHANGE).select(
        "region_id",
        "horizon",
        target_week.alias("week_start"),
        col("price").alias("naive_price"),
        exp(col("level") + clamp(predicted_change, _MAX_LOG_CHANGE)).alias(
            "forecast_price"
        ),
    )
    actuals = prices.filter(col("week_start") > cutoff).selectExpr(
        "region_id", "week_start", "price AS actual_price"
    )
    return forecasts.join(actuals, ["region_id", "week_start"], "left").select(
        "region_id",
        "horizon",
        "week_start",
        "naive_price",
        "actual_price",
        "forecast_price",
    )


def report_errors(forecasts: DataFrame) -> Row:
    """Log and return the mean absolute log error of the model and the no-change baseline."""
    errors = forecasts.selectExpr(
        "count(actual_price) AS compared",
        "avg(abs(ln(forecast_price / actual_price))) AS model",
        "avg(abs(ln(naive_price / actual_price))) AS no_change",
    ).first()
    log.info("Error over %d forecasts: model %s, no change %s", *errors)
    return errors
