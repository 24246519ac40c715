"""Individual model transformations exposed as queries, for debugging unexpected values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from housetide.functions import names
from housetide.functions.numbers import percent
from housetide.plans import cleaning, marts, reports, star
from housetide.plans.layers import (
    load_cleaned_rows,
    load_star_schema,
    load_price_report,
)
from housetide.plans.staging import stage, with_standard_names
from housetide.schema import COUNT_METRICS, DECIMAL_METRICS, LAKE_KEY, ONE_WEEK
from housetide.sources.inputs import Inputs


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and reorder the lake columns to match the models, without casting the metrics."""
    return with_standard_names(Inputs(spark, data_dir).lake())


def cast_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period bounds as ``timestamp_ntz`` and ``last_updated`` as ``timestamp``."""
    return _load_staged_rows(spark, data_dir).select(
        "period_begin", "period_end", "last_updated"
    )


def cast_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's key and its fractional metrics cast to decimals with scale 9."""
    return _load_staged_rows(spark, data_dir).selectExpr(*LAKE_KEY, *DECIMAL_METRICS)


def cast_int_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labels cast to ``string``, and IDs and counts cast to ``bigint``."""
    return _load_staged_rows(spark, data_dir).select(
        "region_type",
        "region_type_id",
        "region_name",
        "region_id",
        "duration",
        *COUNT_METRICS
    )


def filter_has_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake rows where ``active_listings`` is not null."""
    return cleaning.drop_missing_listings(Inputs(spark, data_dir).lake())


def filter_has_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake rows whose region name has a state suffix."""
    return cleaning.drop_missing_state(Inputs(spark, data_dir).lake())


def split_region_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each distinct region name in the lake into its place name and state suffix."""
    return _count_by_region_name(spark, data_dir).withColumns(
        {
            "place": names.extract_place_name("region_name"),
            "state_part": names.state_part("region_name"),
        }
    )


def extract_state_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the state code from each distinct region name in the lake."""
    return _count_by_region_name(spark, data_dir).withColumn(
        "state_code", names.state_code("region_name")
    )


def lookup_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the state for each distinct region name by state code, keeping unmatched names."""
    states_df = Inputs(spark, data_dir).states()
    return cleaning.with_state(extract_state_code(spark, data_dir), states_df)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows with ``state_code`` and the parsed place name as ``region_name``."""
    return cleaning.with_parsed_name(_load_staged_rows(spark, data_dir))


def dedupe_first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region ID and update time of the row retained for each deduplication key."""
    cleaned_df = load_cleaned_rows(spark, data_dir, ["active_listings"])
    return cleaned_df.select(*cleaning.DEDUP_KEY, "region_id", "last_updated")


def project_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rows without the label columns that belong to the dimensions."""
    return star.drop_label_columns(load_cleaned_rows(spark, data_dir))


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact row's hashed surrogate key and its source columns."""
    fact_df = star.build_fact_table(load_cleaned_rows(spark, data_dir, metrics=()))
    return fact_df.select("unique_id", *star.FACT_ID_COLUMNS)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct region, type and state combinations used to build the dimensions."""
    inputs = Inputs(spark, data_dir)
    return star.extract_dimension_members(inputs.lake(), inputs.states())


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact row's price with labels joined from the three dimensions."""
    joined_df = star.join_dimensions(
        load_star_schema(spark, data_dir, ["median_sale_price"])
    )
    return joined_df.select(*reports.REPORT_KEY, "region_id", "median_sale_price")


def filter_metro_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-week metro prices used in the weekly reports, with dimension labels."""
    metro_df = reports.get_metro_facts(
        load_star_schema(spark, data_dir, ["median_sale_price"]), ONE_WEEK
    )
    return metro_df.select(*reports.REPORT_KEY, "region_id", "median_sale_price")


def group_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly report of maximum values, before it is sorted and written."""
    return reports.peak_report(
        load_star_schema(spark, data_dir, reports.PEAK_METRICS), ONE_WEEK
    )


def group_avg_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly report of counts and averages, before it is sorted and written."""
    return load_price_report(spark, data_dir)


def ratio_to_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of listings with price drops as a ratio and an unrounded percentage."""
    share = col("pct_active_listings_with_price_drops")
    return _load_staged_rows(spark, data_dir).select(
        *LAKE_KEY, share.alias("share"), percent(share).alias("percentage")
    )


def sort_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region dimension sorted by name, before it is written."""
    regions_df = star.region_dimension(load_cleaned_rows(spark, data_dir, metrics=()))
    return marts.sort_table("dim_region", regions_df)


def sort_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly report of maximum values by descending price, before it is written."""
    return marts.sort_table("report_weekly", group_max(spark, data_dir))


def sort_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly price report by descending period, before it is written."""
    return marts.sort_table(marts.PRICE_REPORT, load_price_report(spark, data_dir))


def _load_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(Inputs(spark, data_dir).lake())


def _count_by_region_name(spark: SparkSession, data_dir: str) -> DataFrame:
    lake_rows = Inputs(spark, data_dir).lake()
    return lake_rows.groupBy("region_name").agg(count("*").alias("row_count"))
