"""Entry points that build individual warehouse models from a directory of input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from housetide.plans import marts
from housetide.plans.layers import load_cleaned_rows, load_star_schema
from housetide.plans.reports import PEAK_METRICS, PRICE_METRICS
from housetide.plans.staging import stage
from housetide.plans.star import build_fact_table
from housetide.sources.inputs import Inputs
from housetide.sources.warehouse import Warehouse


def staged_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a view of the data lake with standardized column names and exact types."""
    return marts.register_temp_view(
        marts.STAGED_VIEW, stage(Inputs(spark, data_dir).lake())
    )


def cleaned_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a view of valid, deduplicated rows with parsed region names and state attributes."""
    return marts.register_temp_view(
        marts.CLEANED_VIEW, load_cleaned_rows(spark, data_dir)
    )


def dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of distinct region id and name pairs in the cleaned data."""
    return _build_dimension(spark, data_dir, "dim_region")


def dim_region_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of distinct region type id and label pairs in the cleaned data."""
    return _build_dimension(spark, data_dir, "dim_region_type")


def dim_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the state dimension (code, name, census region, division) from the cleaned data."""
    return _build_dimension(spark, data_dir, "dim_state")


def fact_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with each cleaned row's surrogate key, dimension keys and metrics."""
    fact = build_fact_table(load_cleaned_rows(spark, data_dir))
    return Warehouse.for_one_run(spark).replace(marts.FACT, fact)


def report_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each metro's maximum metric values per one-week window."""
    return _build_report(spark, data_dir, "report_weekly", PEAK_METRICS)


def report_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each metro's maximum metric values per four-week window."""
    return _build_report(spark, data_dir, "report_monthly", PEAK_METRICS)


def report_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each metro's maximum metric values per twelve-week window."""
    return _build_report(spark, data_dir, "report_quarterly", PEAK_METRICS)


def sale_price_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each metro's weekly mean price, listings, price drops, days on market and sales."""
    return _build_report(spark, data_dir, marts.PRICE_REPORT, PRICE_METRICS)


def _build_dimension(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return _materialize_table(
        table, marts.DIMENSIONS[table](load_cleaned_rows(spark, data_dir, metrics=()))
    )


def _build_report(
    spark: SparkSession, data_dir: str, table: str, metrics: Sequence[str]
) -> DataFrame:
    return _materialize_table(
        table, marts.REPORTS[table](load_star_schema(spark, data_dir, metrics))
    )


def _materialize_table(table: str, df: DataFrame) -> DataFrame:
    """Write a table and sort it on read, since scanning sorted files does not preserve order."""
    warehouse = Warehouse.for_one_run(df.sparkSession)
    return marts.sort_table(table, warehouse.replace(table, df))
