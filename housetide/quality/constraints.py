"""Uniqueness, completeness and referential integrity checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, lit

from housetide.functions.keys import all_not_null
from housetide.operators.relations import union_with_label
from housetide.plans.star import StarSchema
from housetide.schema import CONTENT_COLUMNS, LAKE_KEY
from housetide.sources.scratch import write_table


def uniqueness(rows: DataFrame, key: Sequence[str], repeats_location: str) -> DataFrame:
    """Write duplicate keys with their row counts, and return a one-row pass/fail summary.

    Rows with a null in any key column are counted but excluded from the uniqueness check.
    """
    has_key = all_not_null(*key)
    key_counts_df = (
        rows.filter(has_key).groupBy(*key).agg(count("*").alias("row_count"))
    )
    duplicates_df = write_table(key_counts_df.filter("row_count > 1"), repeats_location)
    return (
        rows.select(has_key.alias("has_key"))
        .unionByName(
            duplicates_df.selectExpr("row_count AS copies"), allowMissingColumns=True
        )
        .agg(
            count("has_key").alias("row_count"),
            expr("count_if(NOT has_key) AS null_key_rows"),
            count("copies").alias("repeated_keys"),
            _sum_or_zero("copies").alias("repeated_rows"),
        )
        .withColumn("passed", col("repeated_keys") == 0)
    )


def count_nulls(rows: DataFrame) -> DataFrame:
    """Count nulls in a single pass and return one row per column."""
    columns = rows.columns
    null_count_exprs = [f"count(*) - count({name}) AS {name}" for name in columns]
    return (
        rows.selectExpr("count(*) AS row_count", *null_count_exprs)
        .unpivot("row_count", None, "column_name", "null_count")
        .selectExpr(
            "column_name", "row_count", "null_count", "null_count = 0 AS passed"
        )
    )


def find_key_conflicts(feed_df: DataFrame) -> DataFrame:
    """Return duplicate keys, flagging those whose rows differ in more than ``last_updated``."""
    return (
        feed_df.groupBy(*LAKE_KEY, *CONTENT_COLUMNS)
        .agg(
            count("*").alias("copies"),
            F.min("last_updated").alias("first_updated"),
            F.max("last_updated").alias("latest_updated"),
        )
        .groupBy(*LAKE_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("version_count"),
            (count("*") > 1).alias("conflicting"),
            F.min("first_updated").alias("first_updated"),
            F.max("latest_updated").alias("latest_updated"),
        )
        .filter("row_count > 1")
    )


def check_referential_integrity(star: StarSchema) -> DataFrame:
    """Count the fact rows with no match or multiple matches in each dimension.

    Comparing per-key counts scans the fact table once and avoids join fan-out.
    """
    dimensions = {
        "dim_region": (star.regions, "region_id"),
        "dim_region_type": (star.region_types, "region_type_id"),
        "dim_state": (star.states, "state_code"),
    }
    stack_args = ", ".join(
        f"'{name}', string({key})" for name, (_, key) in dimensions.items()
    )
    fact_keys_df = star.fact.selectExpr(
        f"stack({len(dimensions)}, {stack_args}) AS (dimension_name, key)",
        "true AS is_fact",
    )
    dimension_keys_df = union_with_label(
        {
            name: rows.selectExpr(f"string({key}) AS key", "false AS is_fact")
            for name, (rows, key) in dimensions.items()
        },
        "dimension_name",
    )
    key_counts_df = (
        fact_keys_df.unionByName(dimension_keys_df.filter(all_not_null("key")))
        .groupBy("dimension_name", "key")
        .agg(
            count_if("is_fact").alias("facts"), expr("count_if(NOT is_fact) AS matches")
        )
    )
    dimension_names_df = star.fact.sparkSession.range(1).select(
        explode(lit(list(dimensions))).alias("dimension_name")
    )
    return (
        key_counts_df.unionByName(dimension_names_df, allowMissingColumns=True)
        .groupBy("dimension_name")
        .agg(
            _sum_or_zero("facts").alias("fact_rows"),
            _sum_or_zero("IF(matches = 0, facts, 0)").alias("unmatched_rows"),
            _sum_or_zero("IF(matches > 1, facts, 0)").alias("multiplied_rows"),
            _sum_or_zero("facts * greatest(matches, 1)").alias("joined_rows"),
        )
    )


def _sum_or_zero(expression: str) -> Column:
    return expr(f"coalesce(sum({expression}), 0)")
