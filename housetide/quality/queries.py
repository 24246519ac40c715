"""Data quality queries over a folder of input tables. Audit output goes to the shared folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from housetide.operators.relations import union_with_label
from housetide.plans.layers import load_cleaned_rows
from housetide.plans.star import StarSchema, assemble_star, build_fact_table
from housetide.quality import (
    audit,
    constraints,
    continuity,
    lines,
    reconciliation,
    values,
)
from housetide.schema import LAKE_KEY
from housetide.session import run_concurrently
from housetide.sources.inputs import Inputs
from housetide.sources.scratch import materialize, new_run_folder


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check key uniqueness in the lake, fact and dimension tables."""
    star = _build_star_without_metrics(spark, data_dir)
    tables_with_keys = {
        "market_lake": (Inputs(spark, data_dir).lake(), LAKE_KEY),
        "fact_market": (star.fact, ["unique_id"]),
        "dim_region": (star.regions, ["region_id"]),
        "dim_region_type": (star.region_types, ["region_type_id"]),
        "dim_state": (star.states, ["state_code"]),
    }
    duplicates_dir = new_run_folder(spark, "repeated-keys")
    checks = {
        name: partial(constraints.uniqueness, df, key, f"{duplicates_dir}/{name}")
        for name, (df, key) in tables_with_keys.items()
    }
    return union_with_label(run_concurrently(spark, checks))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of the lake and fact tables."""
    tables = {
        "market_lake": Inputs(spark, data_dir).lake(),
        "fact_market": build_fact_table(load_cleaned_rows(spark, data_dir)),
    }
    return union_with_label(
        {name: constraints.count_nulls(df) for name, df in tables.items()}
    )


def lake_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake's duplicate keys, flagging those with conflicting values."""
    return constraints.find_key_conflicts(Inputs(spark, data_dir).lake())


def star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows that each dimension join drops or duplicates in reports."""
    return constraints.check_referential_integrity(
        _build_star_without_metrics(spark, data_dir)
    )


def validate_snapshot_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid snapshot lines, write valid ones as typed rows, and return the errors."""
    return lines.validate_lines(
        Inputs(spark, data_dir).snapshot_lines(),
        quarantine=new_run_folder(spark, "quarantine"),
        accepted=new_run_folder(spark, "accepted"),
    )


def check_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that violate label, period or metric rules, and count failures per rule."""
    lake_rows = Inputs(spark, data_dir).lake()
    return values.check_rules(
        lake_rows, values.build_value_rules(), new_run_folder(spark, "quarantine")
    )


def metric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each metric's yearly completeness and range to detect unit or coverage changes."""
    return values.profile_metrics_by_year(Inputs(spark, data_dir).lake())


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lake rows dropped by cleaning, and count them by year and reason."""
    inputs = Inputs(spark, data_dir)
    return audit.audit_cleaning(
        inputs.lake(), inputs.states(), new_run_folder(spark, "dropped")
    )


def unmatched_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region names that appear in reports without a state, with suggested matches."""
    inputs = Inputs(spark, data_dir)
    return audit.find_unmatched_region_names(inputs.lake(), inputs.states())


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each delivery's size, regions, latest period and completeness before loading."""
    return continuity.summarise_deliveries(Inputs(spark, data_dir).deliveries())


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing weeks in each region's series."""
    return continuity.missing_weeks(Inputs(spark, data_dir).lake())


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each series' lag behind the latest data and flag stale series."""
    return continuity.check_freshness(Inputs(spark, data_dir).lake())


def yoy_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the recomputed year-over-year price change with the published value."""
    return reconciliation.reconcile_price_change(Inputs(spark, data_dir).lake())


def window_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each multi-week window's sales with the weekly sales it covers."""
    return reconciliation.reconcile_windows(Inputs(spark, data_dir).lake())


def _build_star_without_metrics(spark: SparkSession, data_dir: str) -> StarSchema:
    """Build the star schema without metrics, materializing cleaned rows for its four tables."""
    cleaned_df = materialize(load_cleaned_rows(spark, data_dir, metrics=()))
    return assemble_star(cleaned_df, cleaned_df)
