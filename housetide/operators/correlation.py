"""Exact search for the most correlated partner of each series in a group.

Missing values prevent index-based pruning, so every pair in a group is evaluated. To avoid
producing a row per pair, series are hashed into blocks of bounded size. Each pair of blocks is
computed as a matrix product in one task, which returns only the best match for each series.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    collect_list,
    count,
    expr,
    greatest,
    least,
    size,
    struct,
)

from housetide.operators.joins import null_safe_join
from housetide.operators.ranking import first_row_per_group
from housetide.session import runs_in_tasks
from housetide.sources.scratch import materialize

BLOCK_SIZE = 1024

# Compare correlations at this precision so that floating-point error cannot break a tie.
_DECIMALS = 9
# A variance below this fraction of its sum of squares is unreliable due to cancellation.
_CANCELLATION_THRESHOLD = 1e-4
_PAIR_BATCH_SIZE = 1024
_PARTNER_SCHEMA = (
    "pool string, id bigint, partner_id bigint, correlation double, overlap bigint"
)


def find_most_correlated(
    df: DataFrame, min_overlap: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """For each series, find the other series in its pool with the highest Pearson correlation.

    ``df`` has one finite ``value`` per string ``pool``, bigint ``id`` and integer ``time``.
    Two series are compared over their shared time points, provided there are at least
    ``min_overlap`` and neither series is constant over them. Ties go to the lower id. Returns
    ``pool``, ``id``, ``partner_id``, ``correlation`` and ``overlap``.
    """
    series = materialize(
        df.groupBy("pool", "id")
        .agg(collect_list(struct("time", "value")).alias("series"))
        .filter(size("series") >= min_overlap)
    )
    block_counts = series.groupBy("pool").agg(
        ceil(count("*") / block_size).alias("blocks")
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _find_most_correlated_in_tile(tile, min_overlap)

    candidates = (
        null_safe_join(series, block_counts, ["pool"])
        .withColumn("block", expr("pmod(xxhash64(id), blocks)"))
        .withColumn("other", expr("explode(sequence(0, blocks - 1))"))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .groupBy("pool", "low", "high")
        .applyInArrow(search_tile, _PARTNER_SCHEMA)
    )
    return first_row_per_group(
        candidates,
        ["pool", "id"],
        [f"round(correlation, {_DECIMALS}) DESC", "partner_id"],
    )


@runs_in_tasks
def _find_most_correlated_in_tile(tile: pa.Table, min_overlap: int) -> pa.Table:
    """Find each series' best match across the tile's two blocks, or within its single block."""
    tile = tile.sort_by("id")
    ids = tile["id"].to_numpy()
    block = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    matrix = _align_series(tile["series"].combine_chunks())
    correlation, overlap = _compute_pairwise_correlations(
        matrix[left], matrix[right], min_overlap
    )
    correlation[left[:, None] == right] = -np.inf

    def select_best_matches(
        query_idx: np.ndarray,
        candidate_idx: np.ndarray,
        scores: np.ndarray,
        overlaps: np.ndarray,
    ) -> pa.Table:
        rows = np.flatnonzero(np.isfinite(scores).any(axis=1))
        columns = scores[rows].round(_DECIMALS).argmax(axis=1) if len(rows) else rows
        return pa.table(
            {
                "pool": tile["pool"].take(query_idx[rows]),
                "id": ids[query_idx[rows]],
                "partner_id": ids[candidate_idx[columns]],
                "correlation": scores[rows, columns],
                "overlap": overlaps[rows, columns].astype(np.int64),
            }
        )

    matches = [select_best_matches(left, right, correlation, overlap)]
    if low != high:
        matches.append(select_best_matches(right, left, correlation.T, overlap.T))
    return pa.concat_tables(matches)


def _align_series(series: pa.ListArray) -> np.ndarray:
    """Build a matrix with one row per series and one column per distinct time; gaps are NaN."""
    entries = series.flatten()
    times, columns = np.unique(entries.field("time").to_numpy(), return_inverse=True)
    matrix = np.full((len(series), len(times)), np.nan)
    matrix[series.value_parent_indices().to_numpy(), columns] = entries.field(
        "value"
    ).to_numpy()
    return matrix


def _compute_pairwise_correlations(
    left: np.ndarray, right: np.ndarray, min_overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise correlations over shared times (-inf if undefined) and overlap counts."""
    mask_x, mask_y = (np.isfinite(matrix).astype(float) for matrix in (left, right))
    # Median centring preserves precision for low-variance series and makes constants exactly zero.
    x, y = (
        np.nan_to_num(matrix - np.nanmedian(matrix, axis=1)[:, None])
        for matrix in (left, right)
    )
    overlap = mask_x @ mask_y.T
    sum_x, sum_y = x @ mask_y.T, mask_x @ y.T
    sum_sq_x = x**2 @ mask_y.T
    sum_sq_y = mask_x @ (y**2).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / overlap
        sq_dev_y = sum_sq_y - sum_y**2 / overlap
        correlation = (x @ y.T - sum_x * sum_y / overlap) / np.sqrt(sq_dev_x * sq_dev_y)

    eligible = (overlap >= min_overlap) & (sum_sq_x > 0) & (sum_sq_y > 0)
    unstable = (sq_dev_x <= _CANCELLATION_THRESHOLD * sum_sq_x) | (
        sq_dev_y <= _CANCELLATION_THRESHOLD * sum_sq_y
    )
    pairs = np.argwhere(eligible & unstable)
    for start in range(0, len(pairs), _PAIR_BATCH_SIZE):
        rows, columns = pairs[start : start + _PAIR_BATCH_SIZE].T
        correlation[rows, columns] = _compute_stable_correlations(
            left[rows], right[columns]
        )
    return np.where(eligible, correlation, -np.inf), overlap


def _compute_stable_correlations(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Correlate row-wise, centring each pair over its shared times; -inf if either is constant."""
    overlap_mask = np.isfinite(left) & np.isfinite(right)

    def centre_rows(matrix: np.ndarray) -> np.ndarray:
        first = np.take_along_axis(
            matrix, overlap_mask.argmax(axis=1, keepdims=True), axis=1
        )
        shifted = np.where(overlap_mask, matrix - first, 0)
        return overlap_mask * (
            shifted - shifted.mean(axis=1, keepdims=True, where=overlap_mask)
        )

    x, y = centre_rows(left), centre_rows(right)
    scale = np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1)
    return np.divide(
        (x * y).sum(axis=1), scale, out=np.full(len(x), -np.inf), where=scale > 0
    )
