"""Detection of the weeks in which a market switches between heating and cooling regimes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lag,
    last,
    lit,
    map_from_arrays,
    when,
)

from housetide.functions.dates import WEEKS_PER_YEAR
from housetide.functions.numbers import clamp, non_negative_or_null, positive_or_null
from housetide.series.seasons import decompose
from housetide.series.weekly import aggregate_by_region_week, region_week_window

# Annual log change in each metric that corresponds to one unit of heating.
HEATING_RATES = {
    "price": 0.05,
    "homes_sold": 0.15,
    "listings": -0.15,
    "days_on_market": -0.15,
    "price_drop_percent": -0.15,
}
# Cap on the magnitude of any single metric's signal, in heating units.
_MAX_SIGNAL = 2.0


def detect_turning_points(feed: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return one row per regime change in a region, detected retrospectively.

    Weekly momentum is the mean heating signal across the metrics' deseasonalised trends. A change
    is confirmed (``confirmed_week``) when momentum reaches ``threshold`` in the opposite direction
    and a majority of metrics agree. ``turn_week`` is the most recent sign change in momentum at
    that point. This avoids false positives from noise around zero, seasonality or a single metric.
    """
    momentum = col("momentum")
    direction = when(momentum > 0, "heating").otherwise("cooling")
    is_confirmed = (F.abs(momentum) >= threshold) & expr(
        "2 * metrics_agreeing > metrics_observed"
    )
    direction_changed = ~direction.eqNullSafe(lag(direction).over(region_week_window()))
    return (
        _compute_momentum(feed)
        .withColumn("swing_week", when(direction_changed, col("week_start")))
        .withColumns(
            {
                "turn_week": F.max("swing_week").over(region_week_window()),
                "to_regime": last(when(is_confirmed, direction), True).over(
                    region_week_window()
                ),
            }
        )
        .withColumn("from_regime", lag("to_regime").over(region_week_window()))
        .filter("from_regime != to_regime")
        .selectExpr(
            "region_id",
            "turn_week",
            "week_start AS confirmed_week",
            "from_regime",
            "to_regime",
            "momentum",
            "metrics_agreeing",
            "metrics_observed",
        )
    )


def _compute_momentum(feed: DataFrame) -> DataFrame:
    weekly_metrics = aggregate_by_region_week(
        feed,
        price=avg(positive_or_null("median_sale_price")),
        homes_sold=avg(non_negative_or_null("adjusted_average_homes_sold")),
        listings=avg(non_negative_or_null("active_listings")),
        days_on_market=avg(positive_or_null("median_days_on_market")),
        price_drop_percent=100
        * avg(non_negative_or_null("percent_active_listings_with_price_drops")),
    )
    metric_window = Window.partitionBy("region_id", "metric_name").orderBy("week_no")
    trend_change = col("log_trend") - lag("log_trend").over(metric_window)
    elapsed_years = (
        col("week_no") - lag("week_no").over(metric_window)
    ) / WEEKS_PER_YEAR
    rates = map_from_arrays(lit(list(HEATING_RATES)), lit(list(HEATING_RATES.values())))
    return (
        decompose(weekly_metrics, list(HEATING_RATES))
        .repartition("region_id")
        .withColumn("heat", trend_change / elapsed_years / rates[col("metric_name")])
        .filter("heat IS NOT NULL")
        .withColumn("heat", clamp(col("heat"), _MAX_SIGNAL))
        .groupBy("region_id", "week_no", "week_start")
        .agg(
            avg("heat").alias("momentum"),
            expr(
                "IF(avg(heat) > 0, count_if(heat > 0), count_if(heat < 0)) AS metrics_agreeing"
            ),
            count("*").alias("metrics_observed"),
        )
    )
