"""Lead-lag correlation analysis to identify leading indicators of sale prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from housetide.functions.numbers import clamp, finite_or_null
from housetide.schema import FEED_METRICS
from housetide.series.weekly import aggregate_by_region_week, region_week_window

# Round correlations to this many decimals when ranking, so floating-point error cannot break ties.
_TIE_DECIMALS = 9


def compute_lead_correlations(
    feed_df: DataFrame, target: str = "median_sale_price", max_lead: int = 52
) -> DataFrame:
    """Correlate each other metric's year-over-year change with that of ``target`` at each lead.

    A week's change is the maximum finite ``_yoy`` value among a region's one-week rows, and pairs
    are pooled across regions. Returns one row per metric and lead from 0 to ``max_lead`` weeks;
    ``correlation`` is null unless both series vary. ``is_strongest`` flags each metric's highest
    absolute correlation, with ties going to the shortest lead.
    """
    metrics = [metric for metric in FEED_METRICS if metric != target]
    lead_grid_df = feed_df.sparkSession.range(max_lead + 1, numPartitions=1).select(
        col("id").cast("int").alias("lead_weeks"),
        posexplode(lit(metrics)).alias("metric_no", "metric_name"),
    )
    correlations_df = _correlate_pairs(
        _build_lead_pairs(feed_df, metrics, target, max_lead)
    )
    rank_window = Window.partitionBy("metric_name").orderBy(
        F.round(F.abs("correlation"), _TIE_DECIMALS).desc_nulls_last(), "lead_weeks"
    )
    is_strongest = col("correlation").isNotNull() & (
        row_number().over(rank_window) == 1
    )
    return lead_grid_df.join(
        correlations_df, ["metric_no", "lead_weeks"], "left"
    ).select(
        "metric_name",
        "lead_weeks",
        coalesce("pair_count", lit(0)).alias("pair_count"),
        "correlation",
        is_strongest.alias("is_strongest"),
    )


def _build_lead_pairs(
    feed_df: DataFrame, metrics: list[str], target: str, max_lead: int
) -> DataFrame:
    """Pair each metric's change (``x``) with the target's change (``y``) at each lead.

    A forward-looking window collects the target values to avoid a self-join. The pairs are
    pipelined into the next aggregation and are never shuffled or materialized.
    """
    yoy_aggs = {
        metric: F.max(finite_or_null(f"{metric}_yoy")) for metric in (*metrics, target)
    }
    target_struct = struct(col("week_no").alias("later_week"), col(target).alias("y"))
    target_values = collect_list(when(col(target).isNotNull(), target_struct))
    return (
        aggregate_by_region_week(feed_df, **yoy_aggs)
        .withColumn(
            "coming", target_values.over(region_week_window().rangeBetween(0, max_lead))
        )
        .select(
            "week_no", "coming", posexplode(array(*metrics)).alias("metric_no", "x")
        )
        .filter("x IS NOT NULL")
        .select("metric_no", "week_no", "x", inline("coming"))
        .selectExpr("metric_no", "int(later_week - week_no) AS lead_weeks", "x", "y")
    )


def _correlate_pairs(pairs_df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation per metric and lead.

    Constant series are detected by comparing min and max, because their variance may not be
    exactly 0 after partial aggregates are merged.
    """
    return (
        pairs_df.groupBy("metric_no", "lead_weeks")
        .agg(
            count("*").alias("pair_count"),
            expr("try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)) AS ratio"),
            expr("min(x) < max(x) AND min(y) < max(y) AS both_vary"),
        )
        .withColumn(
            "correlation", when(col("both_vary"), clamp(finite_or_null("ratio"), 1.0))
        )
    )
