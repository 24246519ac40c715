"""Exact top-k inner product search with pivot-based pruning (Micó et al., 1994).

Each vector's distances to a set of pivots are precomputed. By the triangle inequality, the largest
difference between two vectors' pivot distances is a lower bound on their distance. Since
2 q·x = |q|² + |x|² - |q - x|², it gives an upper bound on their inner product. Candidates are
scored in descending order of this bound until it falls below the k-th best score.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from housetide.llm.arrays import sliced_arrow_udf
from housetide.operators.ranking import top_n_per_group
from housetide.session import runs_in_tasks
from housetide.sources.scratch import materialize

_MAX_SQUARED_NORM = float(1 << 62)
_NO_SCORE = np.iinfo(np.int64).min
# Relative tolerance for the bounds, far larger than the floating-point error in the distances.
_BOUND_TOLERANCE = 1e-9
# Below this norm, every partial sum of an inner product is an integer that is exact in float32.
_SMALL_NORM = 1 << 12
_PAIRS_PER_BATCH = 1 << 16
_INITIAL_STEP_SIZE = 64


def quantize(vector: Column | str, scale: float) -> Column:
    """Map each component to floor(scale * x), or to null if it is null, non-finite or too large."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < _MAX_SQUARED_NORM, floor(scaled))

    return transform(vector, quantize_component)


def build_pivot_index(
    df: DataFrame,
    vector: Column,
    id_column: str = "vec_id",
    num_pivots: int = 24,
    sample_size: int = 2_048,
) -> DataFrame:
    """Index integer vectors as materialized rows of ``vec_id``, ``vector`` and ``distances``.

    The pivots are the origin plus vectors chosen by farthest-first traversal of ``sample_size``
    sampled rows. They affect only search cost, not results. Shorter vectors are zero-padded. A row
    is dropped if its id, vector or any component is null, or if its norm is 2^31 or more, since
    its scores could overflow a long. ``row_key`` is a surrogate key to distinguish duplicate rows.
    """
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_df = materialize(
        df.select(col(id_column).cast("long"), vector.cast("array<long>"))
        .toDF("vec_id", "vector")
        .filter(col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))
    )
    dimensions = valid_df.agg(F.max(size("vector"))).first()[0] or 1
    padding = array_repeat(lit(0), dimensions - size("vector"))
    padded_df = valid_df.withColumn("vector", concat("vector", padding))
    sample = padded_df.orderBy(xxhash64("vec_id")).limit(sample_size).toArrow()
    pivots = _farthest_first_traversal(
        _to_matrix(sample["vector"].combine_chunks(), dimensions), num_pivots
    )

    def compute_distances(vectors: pa.Array) -> pa.Array:
        points = _to_matrix(vectors, dimensions)
        distances = np.column_stack(
            [np.linalg.norm(points - pivot, axis=1) for pivot in pivots]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(points) + 1) * len(pivots), distances.ravel()
        )

    indexed_df = padded_df.withColumn(
        "distances", sliced_arrow_udf(compute_distances, "array<double>")("vector")
    )
    return materialize(indexed_df.withColumn("row_key", monotonically_increasing_id()))


def top_inner_products(
    table: DataFrame, is_query: Column, k: int, block_size: int = 16_384
) -> DataFrame:
    """Return the top ``k`` matches for each ``is_query`` row of a ``build_pivot_index`` table.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Every row
    with a different id is a candidate, and ties go to the smaller id. A query with fewer than
    ``k`` candidates returns all of them. Duplicate rows count separately, both as queries and as
    candidates. The result is empty if there are no queries.

    Queries and candidates are cogrouped into tiles of up to about ``block_size`` rows per side,
    and each tile emits at most ``k`` rows per query.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    counts = table.agg(count_if(is_query), count("*")).first()
    num_query_blocks, num_candidate_blocks = (
        max(1, math.ceil(n / block_size)) for n in counts
    )
    num_candidate_blocks = max(
        num_candidate_blocks, table.sparkSession.sparkContext.defaultParallelism
    )

    def replicate_to_tiles(
        df: DataFrame, num_blocks: int, num_other_blocks: int
    ) -> DataFrame:
        block_id = pmod(xxhash64("row_key"), num_blocks).cast("int")
        other_block_id = explode(sequence(lit(0), lit(num_other_blocks - 1)))
        return df.toDF(*df.columns).withColumns(
            {"own": block_id, "other": other_block_id}
        )

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return search_tile(queries, candidates, k)[0]

    queries = replicate_to_tiles(
        table.filter(is_query), num_query_blocks, num_candidate_blocks
    ).groupBy("own", "other")
    candidates = replicate_to_tiles(
        table, num_candidate_blocks, num_query_blocks
    ).groupBy("other", "own")
    schema = "row_key long, query_id long, vec_id long, score long"
    tile_matches = queries.cogroup(candidates).applyInArrow(search, schema)
    top_matches = top_n_per_group(
        tile_matches, ["row_key"], ["score DESC", "vec_id"], k
    )
    return top_matches.selectExpr("query_id", "rank_no AS rank", "vec_id", "score")


@runs_in_tasks
def search_tile(
    queries: pa.Table, candidates: pa.Table, k: int
) -> tuple[pa.Table, int]:
    """Return each query's top ``k`` candidates and the total number of pairs scored."""
    column_names = ["row_key", "query_id", "vec_id", "score"]
    matches = []
    num_scored = 0
    if len(queries) and len(candidates):
        candidate_block = _VectorBlock(candidates)
        batch_size = math.ceil(_PAIRS_PER_BATCH / len(candidates))
        for start in range(0, len(queries), batch_size):
            query_block = _VectorBlock(queries.slice(start, batch_size))
            scores, thresholds = _score_with_pruning(query_block, candidate_block, k)
            is_scored = scores > _NO_SCORE
            num_scored += np.count_nonzero(is_scored)
            rows, columns = np.nonzero(is_scored & (scores >= thresholds[:, None]))
            ids = candidate_block.ids[columns]
            values = scores[rows, columns]
            order = np.lexsort((ids, -values, rows))
            top_indices = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
            matches.append(
                np.stack([query_block.keys[rows], query_block.ids[rows], ids, values])[
                    :, top_indices
                ]
            )
    return (
        pa.table(list(np.hstack([np.empty((4, 0), np.int64), *matches])), column_names),
        num_scored,
    )


class _VectorBlock:
    """Pivot index rows as NumPy arrays. ``distances`` has one row per pivot; row 0 holds the norms.

    Small-norm vectors are stored as float32 for speed. Their inner products remain exact, even
    against an int64 block, where NumPy promotes the computation to float64.
    """

    def __init__(self, table: pa.Table):
        vectors, distances = (
            table[name].combine_chunks() for name in ("vector", "distances")
        )
        self.keys = table["row_key"].to_numpy()
        self.ids = table["vec_id"].to_numpy()
        self.distances = np.ascontiguousarray(
            _to_matrix(distances, len(distances[0])).T
        )
        exact_dtype = np.float32 if self.distances[0].max() < _SMALL_NORM else np.int64
        self.vectors = _to_matrix(vectors, len(vectors[0])).astype(
            exact_dtype, copy=False
        )


def _score_with_pruning(
    queries: _VectorBlock, candidates: _VectorBlock, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the scores of all unpruned pairs and each query's k-th best score.

    The step size grows 1.5x per iteration, allowing early termination while keeping the number of
    iterations low for a full scan.
    """
    bounds = _compute_upper_bounds(queries.distances, candidates.distances)
    order = np.argsort(-bounds, axis=1)
    scores = np.full(bounds.shape, _NO_SCORE)
    top_scores = np.full((len(bounds), k), _NO_SCORE)
    active, end = np.arange(len(bounds)), 0
    while end < order.shape[1]:
        start = end
        end = end + end // 2 + _INITIAL_STEP_SIZE
        active = active[bounds[active, order[active, start]] >= top_scores[active, 0]]
        if not len(active):
            break
        columns = order[active, start:end]
        products = (
            candidates.vectors.take(columns, axis=0) @ queries.vectors[active, :, None]
        )
        new_scores = products[..., 0].astype(np.int64)
        new_scores[candidates.ids[columns] == queries.ids[active, None]] = _NO_SCORE
        scores[active[:, None], columns] = new_scores
        top_scores[active] = np.partition(
            np.hstack([top_scores[active], new_scores]), -k, axis=1
        )[:, -k:]
    return scores, top_scores[:, 0]


def _compute_upper_bounds(
    query_dists: np.ndarray, candidate_dists: np.ndarray
) -> np.ndarray:
    """Compute an upper bound on each query-candidate inner product from the pivot distances."""
    lower_bounds = np.zeros((query_dists.shape[1], candidate_dists.shape[1]))
    diff = np.empty_like(lower_bounds)
    for query_dist, candidate_dist in zip(query_dists, candidate_dists):
        np.abs(np.subtract(query_dist[:, None], candidate_dist, out=diff), out=diff)
        np.maximum(lower_bounds, diff, out=lower_bounds)
    lower_bounds = np.maximum(
        lower_bounds - _BOUND_TOLERANCE * max(query_dists.max(), candidate_dists.max()),
        0,
    )
    return (
        (query_dists[0, :, None] ** 2 + candidate_dists[0] ** 2)
        * (1 + _BOUND_TOLERANCE)
        - lower_bounds**2
    ) / 2


def _farthest_first_traversal(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots, starting at the origin and adding the point farthest from all prior pivots."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.linalg.norm(sample, axis=1)
    while len(pivots) < num_pivots and min_distances.any():
        pivots.append(sample[min_distances.argmax()].astype(float))
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
    return np.array(pivots)


def _to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(-1, width)
