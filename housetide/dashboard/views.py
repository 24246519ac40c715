"""Build all dashboard views for one selection of the weekly price report."""

from pyspark.sql import DataFrame

from housetide.dashboard.summaries import (
    METRO_KEY,
    rank_metros,
    rank_states,
    summarize_states,
)
from housetide.dashboard.trends import compute_weekly_trends


def build_dashboard_views(report: DataFrame, top_n: int = 10) -> dict[str, DataFrame]:
    """Return sorted summary, ranking and weekly trend DataFrames, keyed by view name."""
    return {
        "state_summary": summarize_states(report).orderBy("state_name"),
        "top_states": rank_states(report, count=top_n).orderBy(
            "measure_name", "rank_no"
        ),
        "top_metros": rank_metros(report, count=top_n).orderBy(
            "measure_name", "rank_no"
        ),
        "state_trends": compute_weekly_trends(report).orderBy(
            "state_name", "period_begin"
        ),
        "metro_trends": compute_weekly_trends(report, METRO_KEY).orderBy(
            *METRO_KEY, "period_begin"
        ),
    }
