import math
import random

import pytest
from pyspark.sql.functions import col, lit

from housetide.llm.queries import nearest_vectors
from housetide.llm.search import (
    build_pivot_index,
    quantize,
    search_tile,
    top_inner_products,
)
from tests.llm import plain
from tests.support import assert_same_rows, run_sql_definition, values

VECTOR_SCHEMA = "vec_id long, embedding array<long>"


def test_tiled_search_matches_brute_force_with_ties_and_duplicate_vectors(spark):
    rng = random.Random(0)
    rows = [
        (vec_id, [rng.randint(-3, 3) for _ in range(4)]) for vec_id in range(-300, 600)
    ]
    rows += [(vec_id, [3, 3, -3, 2]) for vec_id in range(600, 1100)]
    index_df = build_pivot_index(
        spark.createDataFrame(rows, VECTOR_SCHEMA), col("embedding"), sample_size=50
    )
    result_df = top_inner_products(
        index_df, col("vec_id") % 3 == 0, k=5, block_size=400
    )
    assert values(result_df) == plain.top_products(rows, every=3, k=5)


@pytest.mark.parametrize("scale", [100, 10**8])
def test_prunes_most_pairs_in_low_dimensions_without_losing_matches(spark, scale):
    rng = random.Random(1)
    rows = [
        (vec_id, [int(rng.gauss(0, scale)) for _ in range(3)]) for vec_id in range(3000)
    ]
    index_df = build_pivot_index(
        spark.createDataFrame(rows, VECTOR_SCHEMA), col("embedding")
    )
    actual, num_scored = search_tile(
        index_df.filter("vec_id % 100 = 0").toArrow(), index_df.toArrow(), k=3
    )
    expected = [
        (query, *match) for query, _, *match in plain.top_products(rows, every=100, k=3)
    ]
    assert sorted(tuple(row.values())[1:] for row in actual.to_pylist()) == sorted(
        expected
    )
    assert num_scored < 0.2 * 30 * 3000


@pytest.mark.parametrize(
    ("query_size", "candidate_size"),
    [(2047, 2047), (2100, 2100), (2047, 10**9), (10**9, 2047), (10**9, 10**9)],
)
def test_scores_are_exact_beyond_float_precision(spark, query_size, candidate_size):
    rng = random.Random(2)
    upper_bounds = [query_size, *[candidate_size] * 40]
    rows = list(
        enumerate(
            [bound - rng.randrange(9) for _ in range(4)] for bound in upper_bounds
        )
    )
    index_df = build_pivot_index(
        spark.createDataFrame(rows, VECTOR_SCHEMA), col("embedding")
    )
    index_table = index_df.toArrow().sort_by("vec_id")
    actual, _ = search_tile(index_table[:1], index_table[1:], k=40)
    expected = [
        (query, *match)
        for query, _, *match in plain.top_products(rows, every=100, k=40)
    ]
    assert sorted(tuple(row.values())[1:] for row in actual.to_pylist()) == sorted(
        expected
    )


def test_handles_edge_case_vectors(spark):
    valid_rows = [(0, [1.0, -0.1]), (1, [2.0]), (1, [2.0]), (2, []), (3, [-1.0, 1.0])]
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf],
        [-math.inf],
        [1e30],
        [2e9, 2e9],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 4), (None, [1.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    conflicting_df = df.withColumns(
        dict.fromkeys(["vector", "row_key", "own"], lit("x"))
    )
    result_df = top_inner_products(
        build_pivot_index(conflicting_df, quantize("embedding", 2)), lit(True), k=9
    )
    quantized_rows = [(0, [2, -1]), (1, [4]), (1, [4]), (2, []), (3, [-2, 2])]
    assert values(result_df) == plain.top_products(quantized_rows, every=1, k=9)


@pytest.mark.parametrize("rows", [[], [(0, [1])], [(1, [1]), (2, [1])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    index_df = build_pivot_index(
        spark.createDataFrame(rows, VECTOR_SCHEMA), col("embedding")
    )
    assert not top_inner_products(index_df, col("vec_id") == 0, k=1).collect()


def test_nearest_vectors_matches_reference_sql_on_sample_embeddings(
    spark, sample_tables
):
    expected = run_sql_definition("nearest_vectors", sample_tables, ["embeddings"])
    assert expected.num_rows > 0
    assert_same_rows(nearest_vectors(spark, str(sample_tables)).toArrow(), expected)
