"""Price indexes adjusted for regions entering or leaving the feed."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, expr, log

from housetide.functions.dates import week_number_to_monday, truncate_to_month
from housetide.markets.scope import filter_weekly_metro_rows
from housetide.session import runs_in_tasks

_TERM_SCHEMA = (
    "week_no bigint, other_week bigint, weight double, total double, regions bigint"
)


def compute_chained_state_index(cleaned: DataFrame) -> DataFrame:
    """Compute a chained monthly index per state, starting at 100.

    Each month-over-month change uses only metros with a price in both months.
    """
    previous_month_window = (
        Window.partitionBy("state_name", "region_id")
        .orderBy(expr("year(period_month) * 12 + month(period_month)"))
        .rangeBetween(-1, -1)
    )
    cumulative_window = Window.partitionBy("state_name").orderBy("period_month")
    return (
        filter_weekly_metro_rows(cleaned, "state_name", "region_id", "period_begin")
        .filter("median_sale_price > 0")
        .groupBy(
            "state_name",
            "region_id",
            truncate_to_month("period_begin").alias("period_month"),
        )
        .agg(avg("median_sale_price").cast("double").alias("price"))
        .withColumn(
            "log_ratio", log(col("price") / F.max("price").over(previous_month_window))
        )
        .groupBy("state_name", "period_month")
        .agg(
            count("log_ratio").alias("matched_regions"),
            expr("coalesce(avg(log_ratio), 0) AS log_link"),
        )
        .select(
            "state_name",
            "period_month",
            "matched_regions",
            exp("log_link").alias("link_factor"),
            (100 * exp(F.sum("log_link").over(cumulative_window))).alias("price_index"),
        )
    )


def compute_national_index(prices: DataFrame) -> DataFrame:
    """Fit log price with region and week fixed effects; the latest week's index is 100.

    Eliminating the region effects leaves one normal equation per week. Tasks sum each region's
    contribution to those equations, so a single pass gives the exact solution, and the data
    collected to the driver scales with the number of weeks rather than rows. Weeks not connected
    to the latest week through shared regions cannot be put on its scale and are dropped.
    """
    terms = (
        prices.groupBy("region_id")
        .agg(expr("collect_list(struct(week_no, ln(price) AS log_price)) AS history"))
        .select("history")
        .mapInArrow(_build_normal_equation_terms, _TERM_SCHEMA)
        .groupBy("week_no", "other_week")
        .agg(*(F.sum(name).alias(name) for name in ("weight", "total", "regions")))
    )
    effects = prices.sparkSession.createDataFrame(_solve_week_effects(terms.toArrow()))
    return effects.select(
        week_number_to_monday("week_no").alias("week_start"),
        col("regions").alias("region_count"),
        (100 * exp("effect")).alias("price_index"),
    )


@runs_in_tasks
def _build_normal_equation_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the upper triangle of each batch's normal equations; diagonal rows hold weekly sums."""
    for batch in batches:
        history = batch["history"]
        region_idx = history.value_parent_indices().to_numpy()
        entries = history.flatten()
        weeks, week_idx = np.unique(
            entries.field("week_no").to_numpy(), return_inverse=True
        )
        log_price = entries.field("log_price").to_numpy()
        weeks_per_region = np.bincount(region_idx)
        demeaned = (
            log_price
            - (np.bincount(region_idx, log_price) / weeks_per_region)[region_idx]
        )
        regions_per_week = np.bincount(week_idx)

        incidence = np.zeros((len(weeks_per_region), len(weeks)))
        incidence[region_idx, week_idx] = 1
        overlap_weights = incidence.T @ (incidence / weeks_per_region[:, None])
        row, column = np.nonzero(np.triu(overlap_weights))
        on_diagonal = row == column
        yield pa.record_batch(
            {
                "week_no": weeks[row],
                "other_week": weeks[column],
                "weight": regions_per_week[row] * on_diagonal
                - overlap_weights[row, column],
                "total": np.bincount(week_idx, demeaned)[row] * on_diagonal,
                "regions": regions_per_week[row] * on_diagonal,
            }
        )


def _solve_week_effects(terms: pa.Table) -> pa.Table:
    """Solve the normal equations for the week effects, with the latest week's effect fixed at 0."""
    week_no = terms["week_no"].to_numpy()
    other_week = terms["other_week"].to_numpy()
    weeks = terms.filter(week_no == other_week).sort_by("week_no")
    row, column = np.searchsorted(weeks["week_no"].to_numpy(), [week_no, other_week])
    coefficients = np.zeros((len(weeks), len(weeks)))
    coefficients[row, column] = coefficients[column, row] = terms["weight"].to_numpy()

    connected = np.zeros(len(weeks), bool)
    frontier = np.arange(len(weeks)) == len(weeks) - 1
    while frontier.any():
        connected |= frontier
        frontier = coefficients[frontier].any(axis=0) & ~connected

    free_idx = np.flatnonzero(connected)[:-1]
    effects = np.zeros(len(weeks))
    totals = weeks["total"].to_numpy()
    effects[free_idx] = np.linalg.solve(
        coefficients[np.ix_(free_idx, free_idx)], totals[free_idx]
    )
    return (
        weeks.select(["week_no", "regions"])
        .append_column("effect", [effects])
        .filter(connected)
    )
