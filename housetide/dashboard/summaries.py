"""Means and rankings of states and metros."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, count_if, expr, rank

from housetide.functions.keys import all_not_null
from housetide.operators.ranking import top_n_per_group
from housetide.plans.reports import MEASURES

METRO_KEY = ("state_name", "region_name")
PRICE_MEASURES = ("avg_median_sale_price", "avg_median_sale_ppsf")
METRO_RANKING_MEASURES = (
    *PRICE_MEASURES,
    "avg_homes_sold",
    "avg_active_listings",
    "avg_median_days_on_market",
)

# Round means before ranking so that floating-point summation order cannot break a tie.
RANK_DECIMALS = 4


def mean_aggregations(measures: Sequence[str] = MEASURES) -> list[Column]:
    """Return an ``avg`` expression for each measure, aliased to the measure name."""
    return [expr(f"avg({measure}) AS {measure}") for measure in measures]


def mean_per_measure(
    report: DataFrame, group_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return one ``mean_value`` row per group and ``measure_name``, excluding null means."""
    return (
        report.groupBy(*group_cols)
        .agg(*mean_aggregations(measures))
        .unpivot(list(group_cols), list(measures), "measure_name", "mean_value")
        .filter("mean_value IS NOT NULL")
    )


def summarize_states(report: DataFrame) -> DataFrame:
    """Compute all-time means per state. Metros with a null state form one group."""
    return report.groupBy("state_name").agg(
        F.count("*").alias("report_rows"),
        count_distinct("region_name").alias("metro_count"),
        *mean_aggregations(),
    )


def rank_states(
    report: DataFrame, measures: Sequence[str] = MEASURES, count: int = 10
) -> DataFrame:
    """Return the top ``count`` states per measure, breaking ties by ascending name."""
    return _top_n_per_measure(
        report.filter(all_not_null("state_name")), ["state_name"], measures, count
    )


def rank_metros(
    report: DataFrame, measures: Sequence[str] = METRO_RANKING_MEASURES, count: int = 10
) -> DataFrame:
    """Return the top ``count`` metros per measure, breaking ties by ascending name, then state."""
    return _top_n_per_measure(
        report.filter(all_not_null("region_name")), METRO_KEY, measures, count
    )


def summarize_weekly_state_ranks(
    report: DataFrame, measures: Sequence[str] = PRICE_MEASURES
) -> DataFrame:
    """Summarize each state's weekly ranks per measure. Ties within a week share the minimum rank."""
    valid_rows = report.filter(all_not_null("state_name", "period_begin"))
    weekly_rank_window = Window.partitionBy("measure_name", "period_begin").orderBy(
        F.round("mean_value", RANK_DECIMALS).desc()
    )
    return (
        mean_per_measure(valid_rows, ["state_name", "period_begin"], measures)
        .withColumn("rank_no", rank().over(weekly_rank_window))
        .groupBy("measure_name", "state_name")
        .agg(
            F.count("*").alias("weeks_ranked"),
            count_if(col("rank_no") == 1).alias("weeks_first"),
            count_if(col("rank_no") <= 5).alias("weeks_top_five"),
            avg("rank_no").alias("mean_rank"),
        )
    )


def _top_n_per_measure(
    report: DataFrame, group_cols: Sequence[str], measures: Sequence[str], count: int
) -> DataFrame:
    order_by = [f"round(mean_value, {RANK_DECIMALS}) DESC", *reversed(group_cols)]
    top_n = top_n_per_group(
        mean_per_measure(report, group_cols, measures),
        ["measure_name"],
        order_by,
        count,
    )
    return top_n.select("measure_name", "rank_no", *group_cols, "mean_value")
