"""Brute-force checks for the generic operators, with inputs sized to force partitioning."""

from itertools import accumulate, permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from housetide.operators.components import connected_components
from housetide.operators.correlation import find_most_correlated
from housetide.operators.joins import semi_join, anti_join
from housetide.operators.neighbours import find_nearest_neighbours
from housetide.operators.ranking import top_n_per_group, weight_below
from housetide.operators.regression import fit_least_squares
from housetide.operators.versions import build_version_history
from tests.support import executed_plan, settings, values


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def test_semi_and_anti_joins_are_null_safe_and_preserve_duplicates(spark):
    left_df = table(spark, a=[1, 1, None, 2, None], b=[None, None, 1, 2, None])
    right_df = table(spark, a=[1, 1, None], b=pa.array([None, None, None], pa.int64()))
    assert values(semi_join(left_df, right_df, ["a", "b"])) == [
        (None, None),
        (1, None),
        (1, None),
    ]
    assert values(anti_join(left_df, right_df, ["a", "b"])) == [(None, 1), (2, 2)]


def test_anti_join_splits_skewed_partition_when_broadcast_is_disabled(spark):
    left_df = spark.range(60_000, numPartitions=6).selectExpr(
        "id", "IF(id % 3 > 0, -1, id) AS key"
    )
    right_df = spark.range(0, 60_000, 2).toDF("key")
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in executed_plan(anti_join(left_df, right_df, ["key"]))


def test_top_n_ranks_nulls_last_in_both_sort_directions(spark):
    df = table(spark, key=[1, 1, 1, None], value=[None, 2, 3, None])
    assert values(top_n_per_group(df, ["key"], ["value DESC"], 1)) == [
        (None, None, 1),
        (1, 3, 1),
    ]
    assert values(top_n_per_group(df, ["key"], ["value"], 1)) == [
        (None, None, 1),
        (1, 2, 1),
    ]


def test_weight_below_accumulates_across_range_partitions(spark):
    weights = np.random.default_rng(1).integers(1, 9, 300).tolist()
    df = table(spark, key=[None] * 290 + [1] * 10, value=range(300), weight=weights)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = weight_below(df, ["key"], "value", "weight")
    expected = [
        (prefix_sum, sum(group))
        for group in (weights[:290], weights[290:])
        for prefix_sum in accumulate(group[:-1], initial=0)
    ]
    assert len(ranked_df.inputFiles()) > 4
    assert [
        row[1:] for row in values(ranked_df, "value", "weight_below", "group_weight")
    ] == expected


def test_version_history_tracks_changes_to_and_from_null(spark):
    df = table(spark, key=[1] * 5, time=range(5), price=[None, None, 5, 5, None])
    assert values(build_version_history(df, ["key"], "time", ["price"])) == [
        (1, 1, None, 0, 2),
        (1, 2, 5, 2, 4),
        (1, 3, None, 4, None),
    ]


def test_connected_components_handles_shuffled_chain_star_and_self_loop(spark):
    chain = np.random.default_rng(2).permutation(range(-50, 150)).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 520)),
        (7000, 7000),
    ]
    edges += [(8000, None), edges[0]]
    src_ids, dst_ids = zip(*edges)
    expected = [(node, -50) for node in range(-49, 150)]
    expected += [(node, 500) for node in [*range(501, 520), 900]]
    assert (
        values(connected_components(table(spark, one=src_ids, other=dst_ids)))
        == expected
    )


def generate_edge_case_points():
    rng = np.random.default_rng(3)
    return np.vstack(
        [
            rng.normal(size=(200, 3)),
            rng.integers(0, 3, size=(100, 3)),
            np.full((150, 3), 0.25),
            [[40.0, 0, 0], [40.0, 0, 1e-12]],
        ]
    )


@pytest.mark.parametrize(
    ("points", "cell_size"),
    [
        (generate_edge_case_points(), 24),
        (generate_edge_case_points(), 2048),
        (np.eye(3), 2048),
        (np.ones((1, 3)), 2048),
    ],
    ids=["many cells", "one cell", "fewer than asked for", "alone"],
)
def test_nearest_neighbours_match_brute_force(spark, points, cell_size):
    ids = np.random.default_rng(4).permutation(len(points)).tolist()
    distances = np.sqrt(((points[:, None] - points) ** 2).sum(axis=2))
    expected = sorted(
        (point_id, rank, neighbour_id)
        for point_id, row in zip(ids, distances)
        for rank, (_, neighbour_id) in enumerate(
            sorted(p for p in zip(row, ids) if p[1] != point_id)[:5], 1
        )
    )
    neighbours_df = find_nearest_neighbours(
        table(spark, id=ids, point=points.tolist()), 3, 5, cell_size
    )
    assert values(neighbours_df, "id", "rank_no", "neighbour_id") == expected


@pytest.mark.parametrize("block_size", [2, 512])
def test_most_correlated_series_match_brute_force(spark, block_size):
    rng = np.random.default_rng(5)
    series = rng.normal(size=(24, 30))
    series[rng.random(series.shape) < 0.3] = np.nan
    series[1] = series[2] = 3 * series[0]
    series[3] = 0.1
    series[4] = [0.7] * 20 + rng.normal(size=10).tolist()
    series[5, 20:] = np.nan
    series[6] += 1e6
    series[7, 5:] = np.nan

    candidates = {}
    for series_id, partner_id in permutations(range(len(series)), 2):
        x, y = series[[series_id, partner_id]][
            :, np.isfinite(series[series_id] + series[partner_id])
        ]
        if len(x) >= 10 and np.ptp(x) and np.ptp(y):
            score = -round(np.corrcoef(x, y)[0, 1], 9)
            candidates.setdefault(series_id, []).append((score, partner_id, len(x)))
    expected = [
        (series_id, *min(matches)[1:]) for series_id, matches in candidates.items()
    ]

    ids, times = np.nonzero(np.isfinite(series))
    df = table(spark, id=ids, time=times, value=series[ids, times]).withColumn(
        "pool", lit("a")
    )
    df = df.union(df.filter("id = 9").withColumn("pool", lit("alone")))
    assert (
        values(find_most_correlated(df, 10, block_size), "id", "partner_id", "overlap")
        == expected
    )


def test_least_squares_matches_numpy_and_handles_collinear_predictors(spark):
    rng = np.random.default_rng(6)
    a, b, c, noise = rng.normal(size=(4, 80))
    key = np.arange(80) % 2
    b = np.where(key, 2 * a + 1, b)
    c = np.where(key, 5.0, 1000 + c)
    y = 3 + a - b + 0.01 * c + noise
    df = table(spark, key=key, a=a, b=b, c=c, y=y)

    for fit in fit_least_squares(df, ["key"], ["a", "b", "c"], "y").collect():
        design = np.column_stack([np.ones(80), a, b, c])[key == fit.key]
        expected = design @ np.linalg.lstsq(design, y[key == fit.key])[0]
        assert design @ [fit.intercept, fit.a, fit.b, fit.c] == pytest.approx(expected)
        assert fit.rmse == pytest.approx(np.std(y[key == fit.key] - expected))
