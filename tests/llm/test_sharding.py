import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql.functions import col, length, lit

from housetide.llm.corpus import read_table
from housetide.llm.queries import balanced_shards
from housetide.llm.sharding import assign_shards, difference, write_shards
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import settings, values


def loads(rows):
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row.size
    return sorted(shard_sizes.values())


def assert_contiguous_positions(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_differencing_matches_textbook_partitions():
    sizes = [8, 7, 6, 5, 4]
    singletons = [[size] for size in sizes]
    assert sorted(np.bincount(difference(singletons, 2), sizes)) == [14, 16]
    assert sorted(np.bincount(difference(singletons, 3), sizes)) == [8, 11, 11]


def test_merging_partial_partitions_pairs_largest_with_smallest():
    bins = difference([[9, 5, 1], [2, 10, 6]], 3)
    assert list(np.bincount(bins, [9, 5, 1, 2, 10, 6])) == [11, 11, 11]


def test_differencing_balances_better_than_greedy_assignment():
    sizes = sorted(random.Random(0).sample(range(10**6, 10**7), 400), reverse=True)
    greedy_loads = np.zeros(4)
    for size in sizes:
        greedy_loads[greedy_loads.argmin()] += size
    differencing_loads = np.bincount(difference([[size] for size in sizes], 4), sizes)
    assert 10 * np.ptp(differencing_loads) < np.ptp(greedy_loads)


def test_balances_thousands_of_shards():
    sizes = random.Random(2).choices(range(1, 1000), k=50_000)
    assert np.ptp(np.bincount(difference([[size] for size in sizes], 5000), sizes)) < 50


def test_hierarchical_assignment_balances_skewed_groups_regardless_of_partitioning(
    spark,
):
    rng = random.Random(1)
    rows = [(i, i, rng.randint(1, 100)) for i in range(3000)]
    rows += [(3000 + i, -1, 60) for i in range(1500)] + [(5000, -2, 30_000)]
    docs_df = spark.createDataFrame(rows, "doc_id long, team long, size long").coalesce(
        2
    )

    def collect_assignments(df):
        return assign_shards(df, 4, col("size"), col("team"), block_size=50).collect()

    actual = collect_assignments(docs_df)
    *other_loads, max_load = loads(actual)
    assert max_load < 90_000 + 100 and other_loads[-1] - other_loads[0] < 100
    assert len({row.shard for row in actual if row.team == -1}) == 1
    assert sorted(row[:3] for row in actual) == sorted(rows)
    assert_contiguous_positions(actual)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert sorted(collect_assignments(docs_df.repartition(5))) == sorted(actual)


def test_assigns_and_writes_all_edge_case_rows(spark, tmp_path):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).withColumn(
        "SHARD", lit("old")
    )
    write_shards(
        assign_shards(docs_df, 24, length("text"), col("text")), f"{tmp_path}/shards"
    )
    actual = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert Counter(row[:5] for row in actual) == Counter(EDGE_CASE_ROWS)
    assert len({(row.text, row.shard) for row in actual}) == len(
        {row.text for row in actual}
    )
    assert preserves_conflicting_columns(actual)
    assert_contiguous_positions(actual)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 3, lit(1), col("text")).isEmpty()


def test_sample_corpus_shards_are_balanced_by_byte_size(spark, sample_tables):
    actual = balanced_shards(spark, str(sample_tables)).collect()
    texts = dict(
        values(read_table(spark, str(sample_tables), "documents"), "doc_id", "text")
    )
    assert {row.doc_id: (row.size, row.text_crc32) for row in actual} == {
        key: (len(text.encode()) + 8, zlib.crc32(text.encode()))
        for key, text in texts.items()
    }
    assert len({(texts[row.doc_id], row.shard) for row in actual}) == len(
        set(texts.values())
    )
    assert len(loads(actual)) == 24 and np.ptp(loads(actual)) < 100
    assert_contiguous_positions(actual)
