"""Filter the report by state, metro and date, for one selection or all saved selections at once."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    to_date,
)

from housetide.plans.reports import MEASURES

_HAS_REGION_FILTER = "coalesce(array_size(region_names), 0) > 0"
_HAS_STATE_FILTER = "coalesce(array_size(state_names), 0) > 0"
_NUM_SALT_BUCKETS = 64


def filter_report(
    report: DataFrame,
    state_names: Collection[str] = (),
    region_names: Collection[str] = (),
    date_from: date | None = None,
    date_to: date | None = None,
) -> DataFrame:
    """Filter the report by one selection. Predicates are pushed down to a stored report's scan."""
    if state_names:
        report = report.filter(col("state_name").isin(list(state_names)))
    if region_names:
        report = report.filter(col("region_name").isin(list(region_names)))
    if date_from:
        report = report.filter(to_date("period_begin") >= date_from)
    if date_to:
        report = report.filter(to_date("period_begin") <= date_to)
    return report


def pivot_by_metro(
    report: DataFrame, metros: Sequence[tuple[str, str]], measure: str
) -> DataFrame:
    """Pivot a weekly measure to one column per metro, given as ``(region_name, state_name)``."""
    region_names, state_names = zip(*metros)
    return (
        filter_report(report, state_names, region_names)
        .withColumn("metro", concat_ws(", ", "region_name", "state_name"))
        .groupBy("period_begin")
        .pivot("metro", [", ".join(metro) for metro in metros])
        .agg(avg(measure))
    )


def apply_selections(report: DataFrame, selections: DataFrame) -> DataFrame:
    """Return the report rows matching each selection, tagged with its ``filter_id``.

    A null or empty list, or a null date, disables that filter. Null report values never match an
    active filter.
    """
    return _join_selections(report, selections).select("filter_id", *report.columns)


def build_comparison_series(
    report: DataFrame, selections: DataFrame, max_metros: int = 3
) -> DataFrame:
    """Pivot the weekly measure for the first ``max_metros`` metros of each multi-metro selection."""
    metro_exprs = [f"get(region_names, {index})" for index in range(max_metros)]
    when_clauses = " ".join(f"WHEN '{measure}' THEN {measure}" for measure in MEASURES)
    return (
        _join_selections(report, selections.filter("array_size(region_names) >= 2"))
        .filter(
            f"period_begin IS NOT NULL AND region_name IN ({', '.join(metro_exprs)})"
        )
        .withColumn("value", expr(f"CASE measure_name {when_clauses} END"))
        .groupBy("filter_id", "period_begin", "measure_name")
        .agg(
            *(
                expr(
                    f"avg(value) FILTER (WHERE region_name = {metro_expr}) AS value_{position}"
                )
                for position, metro_expr in enumerate(metro_exprs, start=1)
            )
        )
    )


def _join_selections(report: DataFrame, selections: DataFrame) -> DataFrame:
    """Match selections to report rows with an equi-join to avoid a cross join.

    Each selection gets join keys from its most selective filter: one per metro, otherwise one per
    state, otherwise ``all``. Each report row is exploded into its metro, state and ``all`` keys.
    These keys are low-cardinality and skewed, so they are salted in case the selections table is
    too large to broadcast.
    """
    selection_keys = expr(f"""
        CASE WHEN {_HAS_REGION_FILTER} THEN transform(region_names, name -> 'metro ' || name)
             WHEN {_HAS_STATE_FILTER} THEN transform(state_names, name -> 'state ' || name)
             ELSE array('all') END
    """)
    report_keys = expr("array('metro ' || region_name, 'state ' || state_name, 'all')")
    keyed_selections = selections.withColumn(
        "heading", explode(array_distinct(selection_keys))
    )
    exploded_salts = explode(sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)))
    return (
        report.withColumn(
            "salt", pmod(F.hash("region_name", "period_begin"), _NUM_SALT_BUCKETS)
        )
        .withColumn("heading", explode(report_keys))
        .join(keyed_selections.withColumn("salt", exploded_salts), ["heading", "salt"])
        .filter(f"NOT {_HAS_STATE_FILTER} OR array_contains(state_names, state_name)")
        .filter("date_from IS NULL OR to_date(period_begin) >= date_from")
        .filter("date_to IS NULL OR to_date(period_begin) <= date_to")
    )
