"""Ranks and running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from housetide.operators.joins import null_safe_join
from housetide.sources.scratch import materialize


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_no``.

    ``order_by`` holds SQL sort expressions such as ``"price DESC"``; nulls always sort last. Spark
    also applies the limit before the shuffle, so a skewed group shuffles at most ``n`` rows per
    input task. The leading hash does not affect grouping; it lets sorts compare a single number.
    """
    keys_sql = ", ".join(keys)
    order_sql = ", ".join(f"{expr} NULLS LAST" for expr in order_by)
    rank = F.expr(
        f"row_number() OVER (PARTITION BY xxhash64({keys_sql}), {keys_sql} ORDER BY {order_sql})"
    )
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= n)


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group according to ``order_by``."""
    return top_n_per_group(df, keys, order_by, 1).drop("rank_no")


def weight_below(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add the cumulative weight of lower values in each row's group, and the group's total weight.

    ``df`` has one row per group and value. The new columns, ``weight_below`` and
    ``group_weight``, have the same type as ``weight_col``.

    A plain window would sort an entire group in one task. Instead, values are range-partitioned,
    each partition is summed separately, and only the partition totals go through a group-wide
    window. The partitions are materialized because their bounds come from a random sample.
    """
    weight_type = df.schema[weight_col].dataType
    partitioned = materialize(
        df.repartitionByRange(*keys, value_col).withColumn(
            "_range", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.sum(weight_col).cast(weight_type).alias(weight_col))
        .select(
            *keys,
            "_range",
            _sum_preceding(weight_col, group_window.orderBy("_range"))
            .cast(weight_type)
            .alias("_offset"),
            F.sum(weight_col)
            .over(group_window)
            .cast(weight_type)
            .alias("group_weight"),
        )
    )
    local_sum = _sum_preceding(
        weight_col, Window.partitionBy(*keys, "_range").orderBy(value_col)
    )
    cumulative_weight = (col("_offset") + local_sum.cast(weight_type)).cast(weight_type)
    return (
        null_safe_join(partitioned, offsets, [*keys, "_range"])
        .withColumn("weight_below", cumulative_weight)
        .drop("_range", "_offset")
    )


def _sum_preceding(column: str, window: WindowSpec) -> Column:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(column).over(preceding_window), lit(0))
