"""Link 64-bit fingerprints within a Hamming distance using a binary trie self-join.

A single trie over all fingerprints would not fit in one task, so it is first partitioned into
subtries. If the bits are split into d + 1 bands, two fingerprints within distance d match on at
least one full band and land in the subtrie keyed by that band. Oversized subtries are split again
on their remaining bits. This bounds the group size per task without losing any links.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, col, count, expr, lit, pmod

from housetide.llm.arrays import roots
from housetide.llm.expressions import let
from housetide.operators.joins import null_safe_join
from housetide.session import runs_in_tasks
from housetide.sources.scratch import materialize

_ROWS_PER_CALL = 50_000
_PAIRS_PER_STEP = 1 << 16


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_leaves: int = 8192
) -> DataFrame:
    """Return edges spanning the connected components of fingerprints within ``max_distance``.

    ``fingerprints`` must have a single long column. Each task reduces its matching pairs to a
    spanning forest, so the output scales with the number of rows rather than pairs. ``max_leaves``
    caps the fingerprints per subtrie; it affects performance but not connectivity.
    """
    if not 0 <= max_distance < max_leaves.bit_length():
        raise ValueError(
            "max_distance must lie between 0 and the binary logarithm of max_leaves"
        )
    leaves_df, leaf_count = _partition_into_subtries(
        fingerprints, max_distance + 1, max_leaves
    )
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_buckets = max(math.ceil(leaf_count / _ROWS_PER_CALL), num_partitions)

    def build_spanning_forest(table: pa.Table) -> pa.Table:
        values = table["bits"].to_numpy()
        nodes, node_ids = np.unique(values, return_inverse=True)
        parents = np.arange(len(nodes))
        for left, right in close_pairs(table["trie"].to_numpy(), values, max_distance):
            parents = _union_components(parents, node_ids[left], node_ids[right])
        has_parent = parents != np.arange(len(nodes))
        return pa.table({"one": nodes[has_parent], "other": nodes[parents[has_parent]]})

    bucketed_df = leaves_df.withColumn("call", pmod("trie", lit(num_buckets)))
    return bucketed_df.groupBy("call").applyInArrow(
        build_spanning_forest, "one long, other long"
    )


@runs_in_tasks
def close_pairs(
    tries: np.ndarray, values: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of distinct values that share a trie and are within ``max_distance``.

    Nodes are traversed in pairs, starting from the two children of each internal node. A pair and
    its descendants are pruned once the bits fixed in both nodes differ in too many positions.
    """
    order = np.lexsort((values.view(np.uint64), tries))
    first_leaf, prefix_masks, zero_child = _build_tries(
        tries[order], values.view(np.uint64)[order]
    )
    positions = order[first_leaf]
    bits = values.view(np.uint64)[positions]
    children = zero_child[zero_child >= 0]
    stack = [(children, children + 1)]
    while stack:
        left, right = stack.pop()
        if len(left) > _PAIRS_PER_STEP:
            stack += zip(np.array_split(left, 2), np.array_split(right, 2))
            continue
        distances = np.bitwise_count(
            (bits[left] ^ bits[right]) & prefix_masks[left] & prefix_masks[right]
        )
        left = left[distances <= max_distance]
        right = right[distances <= max_distance]
        # Expand the node with the shorter prefix. If that node is a leaf, both are.
        expanded = np.where(prefix_masks[left] <= prefix_masks[right], left, right)
        unexpanded = left + right - expanded
        children = zero_child[expanded]
        is_internal = children >= 0
        yield positions[expanded[~is_internal]], positions[unexpanded[~is_internal]]
        if is_internal.any():
            children = children[is_internal]
            stack.append(
                (np.append(children, children + 1), np.tile(unexpanded[is_internal], 2))
            )


def _partition_into_subtries(
    fingerprints: DataFrame, num_bands: int, max_leaves: int
) -> tuple[DataFrame, int]:
    """Return a DataFrame of ``trie`` and ``bits``, and an upper bound on its row count.

    ``fixed`` is the mask of bits shared by a subtrie's fingerprints. An oversized subtrie has at
    least one free bit per band, so every split fixes more bits and the loop terminates.
    """
    distinct_df = fingerprints.toDF("bits").distinct()
    pending_df = materialize(
        distinct_df.selectExpr("bits", "0L AS fixed", "0L AS trie")
    )
    completed_dfs, leaf_count = [], 0
    while True:
        masks_df = (
            pending_df.select("fixed")
            .distinct()
            .withColumn("masks", _expand_band_masks(num_bands))
        )
        split_df = (
            null_safe_join(pending_df, materialize(masks_df), ["fixed"])
            .selectExpr("bits", "explode(masks) AS fixed", "trie")
            .withColumn("trie", expr("xxhash64(trie, fixed, bits & fixed)"))
        )
        leaf_count += pending_df.count() * num_bands
        sizes_df = split_df.groupBy("trie").agg(count("*").alias("leaves"))
        oversized_df = materialize(
            sizes_df.filter(col("leaves") > max_leaves).select("trie")
        )
        if oversized_df.isEmpty():
            return (
                reduce(DataFrame.union, completed_dfs, split_df).select("trie", "bits"),
                leaf_count,
            )
        completed_dfs.append(
            null_safe_join(split_df, oversized_df, ["trie"], "left_anti")
        )
        pending_df = materialize(
            null_safe_join(split_df, oversized_df, ["trie"], "left_semi")
        )


def _expand_band_masks(num_bands: int) -> Column:
    """Assign the free bits to bands round-robin and return each band's mask ORed with ``fixed``."""
    all_bits = lit((1 << np.arange(64, dtype=np.uint64)).view(np.int64))
    free_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(col("fixed")) == 0)

    def build_mask(bits: Column, band: int) -> Column:
        band_bits = F.filter(bits, lambda _, index: index % num_bands == band)
        return aggregate(band_bits, "fixed", lambda mask, bit: mask.bitwiseOR(bit))

    return let(
        free_bits,
        lambda bits: array(*(build_mask(bits, band) for band in range(num_bands))),
    )


def _build_tries(tries: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
    """Build path-compressed tries level by level. Values must be sorted within each trie.

    Returns, for each node, the index of its first value, the mask of its values' common prefix,
    and its 0-bit child (-1 for a leaf). The 1-bit child immediately follows the 0-bit child.
    """
    starts = np.flatnonzero(np.append(True, tries[1:] != tries[:-1]))
    ends = np.append(starts[1:], len(values)) - 1
    levels, node_count = [], 0
    while len(starts):
        suffix_masks = values[starts] ^ values[ends]
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_masks |= suffix_masks >> shift
        is_internal = suffix_masks > 0
        node_count += len(starts)
        zero_child = np.where(
            is_internal, node_count + 2 * (is_internal.cumsum() - 1), -1
        )
        levels.append((starts, ~suffix_masks, zero_child))

        starts = starts[is_internal]
        ends = ends[is_internal]
        zero_branch_max = values[starts] | suffix_masks[is_internal] >> 1
        low, high = starts, ends
        while (high - low > 1).any():
            middle = (low + high) // 2
            in_zero_branch = values[middle] <= zero_branch_max
            low = np.where(in_zero_branch, middle, low)
            high = np.where(in_zero_branch, high, middle)
        starts = np.c_[starts, high].ravel()
        ends = np.c_[low, ends].ravel()
    return [np.concatenate(column) for column in zip(*levels)]


def _union_components(
    parents: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to a union-find forest where each node points to its component's smallest node."""
    while (is_disjoint := parents[left] != parents[right]).any():
        left = parents[left[is_disjoint]]
        right = parents[right[is_disjoint]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        parents = roots(parents)
    return parents
