from bisect import bisect_right
from itertools import accumulate

import pyarrow as pa
from pyspark.sql.functions import col, lit, spark_partition_id

from housetide.llm.arrays import get_bytes_and_offsets, slices
from housetide.llm.expressions import (
    count_at_most,
    prefix_scan,
    text_or_empty,
    word_count,
)
from housetide.llm.lineup import assign_shuffled_offsets
from housetide.llm.sampling import sample_to_byte_limit
from tests.llm.documents import evaluate_per_text
from tests.support import executed_plan, settings, values


def test_prefix_scan_computes_running_totals_for_varying_lengths(spark):
    arrays = [list(range(3, 3 + length)) for length in range(40)]
    df = spark.createDataFrame([(array,) for array in arrays], "items array<int>")
    totals = df.select(prefix_scan(col("items"), lambda acc, x: acc + x)).collect()
    assert [row[0] for row in totals] == [list(accumulate(array)) for array in arrays]


def test_count_at_most_includes_equal_items(spark):
    items = [1, 3, 3, 3, 4, 8, 9, 9]
    counts = (
        spark.range(11)
        .select(count_at_most(lit(items), col("id"), len(items)))
        .collect()
    )
    assert [row[0] for row in counts] == [
        bisect_right(items, value) for value in range(11)
    ]


def test_word_count_splits_only_on_ascii_whitespace(spark):
    texts = [None, "", " \n", "a\x0bb\x0cc", "a\xa0b\x1cc"]
    assert evaluate_per_text(spark, texts, word_count("text")) == [0, 0, 0, 3, 1]


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # Intentionally invalid UTF-8.
    invalid = lit(b"a\xffb").cast("string")
    assert (
        spark.range(1).select(text_or_empty(invalid)).first()[0]
        == "a\N{REPLACEMENT CHARACTER}b"
    )


def test_slices_respect_byte_limit_except_for_single_values():
    texts = ["ab" * length for length in (1, 500, 2, 3, 0, 4, 5)]
    chunks = list(slices(pa.array(texts), 40))
    assert all(chunk.nbytes <= 40 or len(chunk) == 1 for chunk in chunks)
    assert b"".join(
        get_bytes_and_offsets(chunk)[0].tobytes() for chunk in chunks
    ).decode() == "".join(texts)


def test_sampling_stops_after_text_that_crosses_byte_limit(spark):
    rows = [(f"{number:010}", label) for number in range(20) for label in "ab"] * 3
    df = spark.createDataFrame(rows, "text string, label string")
    sample = sample_to_byte_limit(df, col("label"), 45).collect()
    assert sorted(row.label for row in set(sample)) == ["a"] * 5 + ["b"] * 5


def test_skewed_group_offsets_are_assigned_across_partitions_after_one_shuffle(spark):
    df = spark.range(500).selectExpr(
        "id", "CAST(NULL AS STRING) AS team", "2 AS length"
    )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        result = assign_shuffled_offsets(df, "team", "length", ["id"], seed=0)
        assert (
            "Exchange" not in executed_plan(result.rows).partition("SortMergeJoin")[0]
        )
        offsets, partition_ids = zip(
            *values(result.rows.select("offset", spark_partition_id()))
        )
    assert offsets == tuple(range(0, 1000, 2)) and len(set(partition_ids)) > 4
    assert values(result.totals) == [(None, 1000)]
