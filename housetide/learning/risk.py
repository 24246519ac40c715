"""Predict the probability that a region's price will be lower a given number of weeks ahead."""

import logging
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp

from housetide.functions.numbers import non_negative_or_null, positive_or_null
from housetide.learning.features import with_price_history, yearly_angle
from housetide.learning.linear import fit_linear_score, with_features
from housetide.series.weekly import (
    region_week_window,
    trailing_weeks_window,
    weekly_prices,
)
from housetide.sources.scratch import materialize

log = logging.getLogger(__name__)

# Each feature is near 0 in a typical market, so nulls are filled with 0. Features are scaled
# so that only extreme values fall outside [-1, 1].
_FEATURES = {
    "latest_move": "5 * (log_price - level)",
    "quarter_move": "5 * (level - quarter_level)",
    "year_move": "3 * (level - year_level)",
    "season_sine": f"sin({yearly_angle('week_no')})",
    "season_cosine": f"cos({yearly_angle('week_no')})",
    "oversupply": "ln(supply / 15) / 2",
    "supply_trend": "ln(supply / usual_supply)",
    "slowdown": "ln(days_on_market / usual_days_on_market)",
    "price_drop_trend": "10 * (price_drops - usual_price_drops)",
    "bidding": "10 * (sale_to_list - 1)",
}


def predict_fall_probabilities(
    feed: DataFrame, split_date: date, weeks_ahead: int = 12
) -> DataFrame:
    """Train on outcomes known before ``split_date`` and score the weeks from that date on."""
    examples = materialize(_build_examples(feed, weeks_ahead))
    training = examples.filter(
        col("week_start") < split_date - timedelta(weeks=weeks_ahead)
    )
    log_odds = fit_linear_score(
        LogisticRegression(regParam=1e-3, tol=1e-4),
        training.withColumn("label", col("fell").cast("double")),
        _FEATURES,
    )
    return examples.filter(col("week_start") >= split_date).select(
        "region_id",
        "week_start",
        "price",
        "fell",
        (1 / (1 + exp(-log_odds))).alias("fall_probability"),
    )


def report_auc(predictions: DataFrame) -> float | None:
    """Log and return the ROC AUC, or None if either class is missing."""
    auc = None
    if predictions.selectExpr("any(fell) AND any(NOT fell)").first()[0]:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="fall_probability")
        auc = evaluator.evaluate(
            predictions.selectExpr("fall_probability", "double(fell) AS label")
        )
    log.info("Area under the ROC curve of the price-fall model: %s", auc)
    return auc


def _build_examples(feed: DataFrame, weeks_ahead: int) -> DataFrame:
    market_metrics = {
        "supply": avg(positive_or_null("weeks_of_supply")),
        "days_on_market": avg(positive_or_null("median_days_on_market")),
        "price_drops": avg(
            non_negative_or_null("percent_active_listings_with_price_drops")
        ),
    }
    sale_to_list = avg(positive_or_null("average_sale_to_list_ratio"))
    rolling_means = {
        f"usual_{name}": avg(name).over(trailing_weeks_window(26))
        for name in market_metrics
    }
    future_price = F.max("price").over(
        region_week_window().rangeBetween(weeks_ahead, weeks_ahead)
    )
    labeled_weeks = (
        with_price_history(
            weekly_prices(feed, sale_to_list=sale_to_list, **market_metrics)
        )
        .withColumns(rolling_means | {"fell": future_price < col("price")})
        .filter("fell IS NOT NULL")
    )
    return with_features(labeled_weeks, _FEATURES, limit=1.0).select(
        "region_id", "week_start", "price", "fell", *_FEATURES
    )
