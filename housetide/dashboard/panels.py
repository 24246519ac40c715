"""Build the three dashboard panels as one table from the stored weekly price report."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline, lit, struct

from housetide.dashboard.selections import filter_report, apply_selections
from housetide.dashboard.summaries import METRO_KEY, RANK_DECIMALS, mean_aggregations
from housetide.functions.keys import all_not_null
from housetide.operators.joins import null_safe_join
from housetide.operators.ranking import weight_below
from housetide.plans.marts import PRICE_REPORT
from housetide.plans.reports import MEASURES
from housetide.sources.scratch import materialize
from housetide.sources.warehouse import Warehouse

# Maps each rank column to the measure it ranks.
RANK_MEASURES = {
    "price_rank": "avg_median_sale_price",
    "ppsf_rank": "avg_median_sale_ppsf",
    "sold_rank": "avg_homes_sold",
    "listings_rank": "avg_active_listings",
    "days_rank": "avg_median_days_on_market",
}


def build_saved_panels(warehouse: Warehouse, selections: DataFrame) -> DataFrame:
    """Build the ``panels`` for all saved selections at once."""
    return panels(apply_selections(warehouse.table(PRICE_REPORT), selections))


def build_ad_hoc_panels(
    warehouse: Warehouse,
    state_names: Collection[str] = (),
    region_names: Collection[str] = (),
    date_from: date | None = None,
    date_to: date | None = None,
) -> DataFrame:
    """Build the ``panels`` for an ad hoc selection, with a null ``filter_id``."""
    filtered_report = filter_report(
        warehouse.table(PRICE_REPORT), state_names, region_names, date_from, date_to
    )
    return panels(filtered_report.withColumn("filter_id", lit(None).cast("bigint")))


def panels(filtered_report: DataFrame) -> DataFrame:
    """Compute unweighted means of report rows per ``filter_id``, ``panel`` and group.

    The ``states`` panel has one row per non-null state, ``metros`` has one per metro with a
    non-null name (its state may be null), and ``trend`` has one per such metro and reported week.
    States and metros are ranked by descending mean, and ties share the minimum rank. Ranks are
    null for null means and for trend rows.
    """
    states = _aggregate_panel(filtered_report, "states", ["state_name"], ["state_name"])
    metros = _aggregate_panel(filtered_report, "metros", METRO_KEY, ["region_name"])
    trend = _aggregate_panel(
        filtered_report,
        "trend",
        [*METRO_KEY, "period_begin"],
        ["region_name", "period_begin"],
    )
    geo_means = materialize(states.unionByName(metros, allowMissingColumns=True))
    return (
        _with_ranks(geo_means)
        .unionByName(trend, allowMissingColumns=True)
        .select(
            "filter_id", "panel", *METRO_KEY, "period_begin", *MEASURES, *RANK_MEASURES
        )
    )


def _aggregate_panel(
    df: DataFrame,
    panel_name: str,
    group_cols: Collection[str],
    non_null_cols: Collection[str],
) -> DataFrame:
    grouped = df.filter(all_not_null(*non_null_cols)).groupBy("filter_id", *group_cols)
    return grouped.agg(*mean_aggregations()).withColumn("panel", lit(panel_name))


def _with_ranks(geo_means: DataFrame) -> DataFrame:
    """Rank all measures in one pass, split by value range so no task sorts all of a panel's metros."""
    measure_structs = (
        struct(
            lit(rank_col).alias("rank_name"),
            (-F.round(measure, RANK_DECIMALS)).alias("level"),
        )
        for rank_col, measure in RANK_MEASURES.items()
    )
    partition_cols = ["filter_id", "panel", "rank_name"]
    unpivoted = geo_means.select("*", inline(array(*measure_structs)))
    level_counts = (
        unpivoted.filter("level IS NOT NULL").groupBy(*partition_cols, "level").count()
    )
    ranks = weight_below(level_counts, partition_cols, "level", "count").selectExpr(
        *partition_cols, "level", "int(weight_below + 1) AS rank_no"
    )
    pivot_exprs = (
        f"max(rank_no) FILTER (WHERE rank_name = '{rank_col}') AS {rank_col}"
        for rank_col in RANK_MEASURES
    )
    ranked = null_safe_join(unpivoted, ranks, [*partition_cols, "level"], "left")
    return ranked.groupBy(*geo_means.columns).agg(*map(expr, pivot_exprs))
