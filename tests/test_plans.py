"""Tests for physical plan properties that determine query scalability."""

import re

import pytest

from housetide.catalog import get_named_queries
from housetide.plans.cleaning import clean
from tests.support import executed_plan, feed_row, create_lake, settings

QUERIES = get_named_queries()
# Bytecode size, in bytes, above which the JVM interprets a method instead of JIT-compiling it.
JIT_METHOD_SIZE_LIMIT = 8000


def get_query_plan(spark, tables_dir, query_name):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "4000"}):
        return executed_plan(QUERIES[query_name](spark, str(tables_dir)))


def find_lake_scan(plan):
    return next(line for line in plan.splitlines() if "market_lake.parquet" in line)


def test_price_report_prunes_columns_and_filters_rows_before_shuffle(
    spark, sample_tables
):
    plan = get_query_plan(spark, sample_tables, "group_avg_count")
    assert "EqualTo(duration,1 weeks)" in find_lake_scan(plan)
    assert "_yoy" not in find_lake_scan(plan)
    assert re.search(r"WindowGroupLimit .*Partial", plan)
    assert "SortMergeJoin" not in plan


def test_cleaning_codegen_stays_within_jit_method_size_limit(
    spark, tmp_path, states, capsys
):
    lake = create_lake(spark, tmp_path, [feed_row()])
    # Use Spark's default method limit, and disable AQE so code is generated before execution.
    conf = {
        "spark.sql.codegen.hugeMethodLimit": "65535",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, conf):
        clean(lake.read(), states).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= JIT_METHOD_SIZE_LIMIT


def test_series_query_reads_four_columns_and_aggregates_before_windowing(
    spark, sample_tables
):
    plan = get_query_plan(spark, sample_tables, "price_moving_averages")
    assert "GreaterThan(median_sale_price,0.0)" in find_lake_scan(plan)
    assert find_lake_scan(plan).partition("ReadSchema:")[2].count(":") == 4
    assert "partial_max" in plan


@pytest.mark.parametrize(
    "name",
    [
        "anti_join_new_rows",
        "drill_down",
        "listings_vs_peers",
        "top_regions",
        "window_consistency",
        "state_weighted_median_price",
    ],
)
def test_large_inputs_avoid_broadcast_cross_join_and_single_partition(
    spark, sample_tables, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(spark, sample_tables, name)
    assert not re.search("Broadcast|CartesianProduct|SinglePartition|EvalPython", plan)
