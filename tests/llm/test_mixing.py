import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from housetide.llm.apportionment import apportion
from housetide.llm.corpus import read_table
from housetide.llm.expressions import word_count
from housetide.llm.mixing import (
    mix_sources,
    assign_cyclic_weights,
    expand_to_whole_documents,
)
from housetide.llm.queries import source_mix
from tests.llm import plain
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import executed_plan, settings, values

WEIGHT_SCHEMA = "source string, weight double"


def test_apportion_matches_sequential_sainte_lague(spark):
    rng = random.Random(0)
    votes = {f"small {i:02}": float(rng.randint(1, 9)) for i in range(25)}
    votes |= {"large": 700.0, "tie a": 45.0, "tie b": 45.0}
    seat_totals = [*range(60), 137, 1000]
    df = spark.createDataFrame(
        [*votes.items(), ("none", 0.0)], "party string, votes double"
    )
    actual = values(apportion(df, [*seat_totals, 10**13]), "house", "party", "seats")
    assert actual[: -len(votes)] == [
        (i, *allocation)
        for i, seat_total in enumerate(seat_totals)
        for allocation in plain.sainte_lague(votes, seat_total).items()
    ]
    assert sum(row[2] for row in actual[-len(votes) :]) == 10**13


def test_shards_meet_quotas_and_sampling_is_deterministic_per_seed(spark):
    rng = random.Random(1)
    sources = ["hot"] * 300 + ["mid"] * 150 + ["rare"] * 10
    rows = [
        (doc_id, source, rng.randint(0, 60)) for doc_id, source in enumerate(sources)
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, source string, words long"
    ).coalesce(2)
    weights = {"hot": 1.0, "mid": 1.5, "rare": 0.05}

    def collect_mix(df, seed):
        weights_df = spark.createDataFrame(list(weights.items()), WEIGHT_SCHEMA)
        mix_df = mix_sources(
            df, weights_df, col("words"), 0.9, 3, 5, block_tokens=50, seed=seed
        )
        return sorted(mix_df.collect())

    actual = collect_mix(docs_df, seed=0)
    num_blocks = round(0.9 * sum(row[2] for row in rows) / 50)
    for shard in range(5):
        totals = Counter()
        for row in actual:
            totals[row.source] += sum(
                piece.tokens for piece in row.pieces if piece.shard <= shard
            )
        block_quotas = plain.sainte_lague(weights, num_blocks * (shard + 1) // 5)
        assert totals == Counter(
            {source: 50 * count for source, count in block_quotas.items()}
        )
    for row in actual:
        assert row.taken == sum(piece.tokens for piece in row.pieces)
        assert all(
            0 <= start < start + tokens <= row.size for _, start, tokens in row.pieces
        )

    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_mix(docs_df.repartition(5), seed=0) == actual
        assert [row.taken for row in collect_mix(docs_df, seed=1)] != [
            row.taken for row in actual
        ]


def test_handles_edge_case_rows_and_weights(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).withColumn(
        "taken", lit("old")
    )
    weights = [
        ("books", 1.0),
        ("books", 1.0),
        (None, 1.0),
        ("web", None),
        ("absent", 5.0),
    ]
    weights_df = spark.createDataFrame(weights, WEIGHT_SCHEMA)
    actual = mix_sources(
        docs_df, weights_df, word_count("text"), max_repeats=2, block_tokens=1
    ).collect()
    assert Counter(row[:5] for row in actual) == Counter(EDGE_CASE_ROWS)
    assert all(
        row.taken == 2 * row.size * (row.source in ("books", None)) for row in actual
    )
    assert preserves_conflicting_columns(actual)


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert mix_sources(docs_df, assign_cyclic_weights(docs_df, [1]), lit(1)).isEmpty()


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "\N{FULLWIDTH TILDE}", "😀", None]
    docs_df = spark.createDataFrame(
        [(source,) for source in sources * 2], "source string"
    )
    assert dict(values(assign_cyclic_weights(docs_df, [3, 1, 2]))) == dict(
        zip(sources, [3, 1, 2, 3, 1])
    )


def test_document_repeat_count_rounds_half_up(spark):
    rows = [(10, 4), (10, 5), (10, 14), (10, 15), (0, 0)]
    expanded_df = expand_to_whole_documents(
        spark.createDataFrame(rows, "size long, taken long")
    )
    assert values(expanded_df, "taken") == [(5,), (14,), (15,), (15,)]


def test_sample_corpus_meets_capped_targets_without_python_udfs(spark, sample_tables):
    docs_df = read_table(spark, str(sample_tables), "documents")
    result_df = source_mix(spark, str(sample_tables))
    assert "Python" not in executed_plan(result_df)
    actual = result_df.join(docs_df, "doc_id").collect()
    source_sizes, sampled_words = Counter(), Counter()
    for row in actual:
        assert row.size == len(plain.words(row.text)) and 0 <= row.taken <= 2 * row.size
        source_sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    weights = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(source_sizes))
    }
    targets = plain.capped_targets(source_sizes, weights, 1.5, 2)
    assert len(actual) == docs_df.count()
    assert {row.source: row.source_size for row in actual} == source_sizes
    assert {row.source: row.target for row in actual} == pytest.approx(targets)
    assert dict(sampled_words) == pytest.approx(targets, abs=48)
