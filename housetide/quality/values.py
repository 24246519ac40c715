"""Validation rules and metric profiling for the lake."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    datediff,
    expr,
    get,
    inline,
    lit,
    posexplode,
    stddev_samp,
    struct,
    when,
    year,
)

from housetide.functions.dates import weeks_in_duration
from housetide.functions.numbers import finite_or_null, is_positive
from housetide.schema import COUNTY, FEED_METRICS, METRO, WEEKS_IN_DURATION
from housetide.sources.scratch import write_table


def build_value_rules() -> dict[str, Column]:
    """Return the feed's validation rules: true if passed, false if failed, null if inapplicable."""
    return {
        "known_type": col("region_type").isin(METRO, COUNTY),
        "known_duration": col("duration").isin(*WEEKS_IN_DURATION),
        "period_length": datediff("period_end", "period_begin")
        == 7 * weeks_in_duration() - 1,
        "updated_after_end": expr("last_updated >= period_end"),
        "price_positive": is_positive("median_sale_price"),
        "listings_not_negative": expr("active_listings >= 0"),
        "share_in_range": expr(
            "percent_active_listings_with_price_drops BETWEEN 0 AND 1"
        ),
    }


def check_rules(
    df: DataFrame, rules: Mapping[str, Column], quarantine_path: str
) -> DataFrame:
    """Quarantine failing rows with their ``broken_rules``; count checks and failures per rule."""
    failed_rules = array_compact(
        array(*(when(~rule, name) for name, rule in rules.items()))
    )
    any_failed = reduce(or_, (~rule for rule in rules.values()))
    write_table(
        df.filter(any_failed).withColumn("broken_rules", failed_rules), quarantine_path
    )
    rule_counts = [
        struct(
            lit(name).alias("rule_name"),
            count(rule).alias("rows_checked"),
            count_if(~rule).alias("rows_failed"),
        )
        for name, rule in rules.items()
    ]
    return df.agg(array(*rule_counts).alias("tallies")).select(inline("tallies"))


def profile_metrics_by_year(feed_df: DataFrame) -> DataFrame:
    """Compute yearly summary statistics per current metric; non-finite values count as missing."""
    unpivoted_df = feed_df.select(
        year("period_begin").alias("period_year"), array(*FEED_METRICS).alias("values")
    ).select("period_year", posexplode("values").alias("metric_no", "value"))
    return (
        unpivoted_df.withColumn("value", finite_or_null("value"))
        .groupBy("period_year", "metric_no")
        .agg(
            get(lit(list(FEED_METRICS)), "metric_no").alias("metric_name"),
            count("value").alias("value_count"),
            expr("count_if(value IS NULL) AS missing_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
            stddev_samp("value").alias("std_dev"),
        )
        .drop("metric_no")
    )
