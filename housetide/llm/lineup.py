"""Assign cumulative offsets to the rows of each group in a seeded random order."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, struct, xxhash64

from housetide.llm.expressions import join_by_struct
from housetide.sources.scratch import materialize


class ShuffledOffsets(NamedTuple):
    """The input rows with an ``offset`` column, and the ``total`` length of each ``group``."""

    rows: DataFrame
    totals: DataFrame


def assign_shuffled_offsets(
    df: DataFrame, group_column: str, length_column: str, keys: Sequence[str], seed: int
) -> ShuffledOffsets:
    """Order each group by a seeded hash of ``keys`` and sum the lengths preceding each row.

    To avoid processing a whole group in one task, the hash's leading bits split it into roughly
    ``spark.sql.shuffle.partitions`` buckets, and only bucket totals go through a group-wide window.
    Offsets do not depend on the bucket count. Rows with identical ``keys`` share a bucket, so the
    keys should include an id. ``df`` is read twice and shuffled once.
    """
    bucket_bits = int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ).bit_length()
    row_hash = xxhash64(lit(seed), *keys)
    bucket = struct(
        col(group_column).alias("group"),
        shiftright(row_hash, 64 - bucket_bits).alias("number"),
    )
    bucketed_df = df.withColumn("cell", bucket)
    bucket_totals_df = materialize(
        bucketed_df.groupBy("cell").agg(F.sum(length_column).alias("total"))
    )

    group_window = Window.partitionBy("cell.group").orderBy("cell.number")
    bucket_offsets_df = bucket_totals_df.select(
        "cell", (F.sum("total").over(group_window) - col("total")).alias("offset")
    )
    bucket_window = (
        Window.partitionBy("cell")
        .orderBy(row_hash, *keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = (
        col("offset") + F.sum(length_column).over(bucket_window) - col(length_column)
    )
    return ShuffledOffsets(
        join_by_struct(bucketed_df, bucket_offsets_df, "cell")
        .withColumn("offset", offset)
        .drop("cell"),
        bucket_totals_df.groupBy(col("cell.group").alias("group")).agg(
            F.sum("total").alias("total")
        ),
    )
