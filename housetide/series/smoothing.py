"""Gap filling and smoothing for weekly prices. ``prices`` is the output of ``weekly_prices``."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lead

from housetide.series.weekly import region_week_window, trailing_weeks_window
from housetide.session import runs_in_tasks

_SMOOTHED_SCHEMA = "region_id bigint, week_start date, price double, smoothed_price double, next_price double"


def compute_moving_averages(
    prices: DataFrame, spans: Sequence[int] = (4, 12, 52)
) -> DataFrame:
    """Compute trailing averages over calendar weeks; missing weeks do not extend the window."""
    max_span = max(spans)
    return prices.select(
        "region_id",
        "week_start",
        "price",
        *(
            avg("price").over(trailing_weeks_window(span)).alias(f"mean_{span}")
            for span in spans
        ),
        count("*").over(trailing_weeks_window(max_span)).alias(f"weeks_in_{max_span}"),
    )


def fill_gaps(prices: DataFrame, max_gap_weeks: int = 13) -> DataFrame:
    """Fill gaps of up to ``max_gap_weeks`` weeks with linearly interpolated prices."""
    with_next = prices.select(
        "*",
        (lead("week_no").over(region_week_window()) - col("week_no")).alias(
            "weeks_to_next"
        ),
        lead("price").over(region_week_window()).alias("next_price"),
    )
    fill_count_sql = (
        f"int(IF(weeks_to_next - 1 <= {max_gap_weeks}, weeks_to_next - 1, 0))"
    )
    return with_next.selectExpr(
        "*", f"explode(sequence(0, {fill_count_sql})) AS step"
    ).selectExpr(
        "region_id",
        "date_add(week_start, 7 * step) AS week_start",
        "IF(step = 0, price, price + (next_price - price) * step / weeks_to_next) AS price",
        "step > 0 AS is_filled",
    )


def exponential_smoothing(
    prices: DataFrame, level_weight: float = 0.3, trend_weight: float = 0.1
) -> DataFrame:
    """Apply Holt's linear method to get the level and one-step-ahead forecast per observed week.

    Each step depends on the previous result, so this cannot be expressed as a window function.
    """

    def smooth_region(weeks: pa.Table) -> pa.Table:
        return _holt(weeks.sort_by("week_start"), level_weight, trend_weight)

    by_region = prices.select("region_id", "week_start", "price").groupBy("region_id")
    return by_region.applyInArrow(smooth_region, _SMOOTHED_SCHEMA)


@runs_in_tasks
def _holt(weeks: pa.Table, level_weight: float, trend_weight: float) -> pa.Table:
    level, *remaining_prices = weeks["price"].to_numpy().tolist()
    trend, levels, forecasts = 0.0, [level], [level]
    for price in remaining_prices:
        level = level_weight * price + (1 - level_weight) * forecasts[-1]
        trend = trend_weight * (level - levels[-1]) + (1 - trend_weight) * trend
        levels.append(level)
        forecasts.append(level + trend)
    return weeks.append_column("smoothed_price", [levels]).append_column(
        "next_price", [forecasts]
    )
