"""Size-balanced sharding using Karmarkar-Karp differencing over indivisible groups.

A partial partition is a list of loads, at most one per shard; a single group is a one-element list.
Differencing repeatedly merges the two partial partitions with the largest spread, adding the
largest load of one to the smallest of the other. The result is another partial partition, so blocks
of groups are merged in parallel and then tree-reduced until one partition remains.
"""

import heapq
import math
from bisect import insort
from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    get,
    lit,
    pmod,
    transform,
    xxhash64,
)

from housetide.llm.arrays import roots
from housetide.llm.expressions import pack_rows, unpack_rows
from housetide.llm.lineup import assign_shuffled_offsets
from housetide.operators.joins import null_safe_join
from housetide.session import runs_in_tasks
from housetide.sources.scratch import materialize

# Number of largest groups per shard to assign first. The rest are balanced around them.
_LEADING_PER_SHARD = 32
# Above the first level each item has one load per shard, so those blocks hold fewer items.
_LOADS_PER_BLOCK = 500_000
# ``bins`` maps an item's loads to bins in its block. One row per block holds the block's ``loads``.
_LEVEL_SCHEMA = "item long, block long, bins array<int>, loads array<long>"


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    group_key: Column,
    id_column: str = "doc_id",
    block_size: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Add a 0-based ``shard`` column and ``slot``, a contiguous 0-based row index per shard.

    Rows with the same ``group_key``, including null, share a shard. A null ``size`` counts as 0.
    A group larger than the average shard size gets its own shard, and the rest are balanced across
    the other shards. Slots are ordered by a seeded hash of the id, which randomizes each shard;
    duplicate rows and null ids get distinct slots. Ties on size are broken by a hash of the group
    key. With fewer groups than shards, some shards stay empty. Empty input gives empty output.

    Each task processes about ``block_size`` groups. ``df`` is read three times, so materialize it
    first if it is expensive to compute.
    """
    if num_shards < 1 or block_size < 2:
        raise ValueError("shards must be at least 1 and block_size at least 2")
    # Hash collisions are harmless: the colliding groups just share a shard.
    packed_df = pack_rows(
        df,
        id=col(id_column),
        item=xxhash64(group_key),
        size=coalesce(size.cast("long"), lit(0)),
        slots=lit(1),
    )
    groups = materialize(
        packed_df.groupBy("item").agg(array(F.sum("size")).alias("loads"))
    )
    sharded_df = null_safe_join(
        packed_df, _assign_groups_to_shards(groups, num_shards, block_size), ["item"]
    )
    with_offsets = assign_shuffled_offsets(
        sharded_df, "shard", "slots", ["id", "item"], seed
    ).rows
    return unpack_rows(
        with_offsets.withColumnRenamed("offset", "slot"), "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new path, partitioned by shard and sorted by slot across files."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


@runs_in_tasks
def difference(partitions: Sequence[Sequence[float]], bins: int) -> np.ndarray:
    """Merge partial partitions into one and return the bin of each load, in input order."""

    def make_heap_entry(
        subsets: list[tuple[float, int]],
    ) -> tuple[float, list[tuple[float, int]]]:
        min_load = subsets[0][0] if len(subsets) == bins else 0
        return min_load - subsets[-1][0], subsets

    load_ids = count()
    heap = [
        make_heap_entry(sorted((load, next(load_ids)) for load in loads))
        for loads in partitions
    ]
    heapq.heapify(heap)
    parents = list(range(next(load_ids)))
    while len(heap) > 1:
        shorter, longer = sorted((heapq.heappop(heap)[1] for _ in range(2)), key=len)
        # Each side's largest loads pair with the other's empty bins, so only the smallest merge.
        num_merges = max(len(longer) + len(shorter) - bins, 0)
        to_insert = shorter[num_merges:]
        for (load, subset), (other_load, other_subset) in zip(
            longer, reversed(shorter[:num_merges])
        ):
            parents[other_subset] = subset
            to_insert.append((load + other_load, subset))
        del longer[:num_merges]
        for subset in to_insert:
            insort(longer, subset)
        heapq.heappush(heap, make_heap_entry(longer))
    return np.unique(roots(np.array(parents)), return_inverse=True)[1]


def _assign_groups_to_shards(
    groups: DataFrame, num_shards: int, block_size: int
) -> DataFrame:
    """Return the ``shard`` assigned to each ``item``."""
    size = col("loads")[0]
    largest_groups = groups.orderBy(size.desc(), "item").limit(
        _LEADING_PER_SHARD * num_shards
    )
    preassigned = _merge_partial_partitions(largest_groups, lit(-1), num_shards)
    items = groups.join(broadcast(preassigned.select("item")), "item", "left_anti")
    item_count, remaining_size = items.agg(F.count("*"), F.sum(size)).first()
    load_offsets = (
        _compute_load_offsets(
            _blocks_to_items(preassigned).first().loads, remaining_size
        )
        if remaining_size
        else None
    )

    levels = []
    while item_count > 1 or not levels:
        item_count = max(1, math.ceil(item_count / block_size))
        levels.append(
            _merge_partial_partitions(
                items, pmod(xxhash64("item"), item_count), num_shards, load_offsets
            )
        )
        items = _blocks_to_items(levels[-1])
        block_size = max(2, min(block_size, _LOADS_PER_BLOCK // num_shards))

    assignments = root_level = _merge_partial_partitions(
        items.union(_blocks_to_items(preassigned)), lit(0), num_shards
    )
    for level in reversed(levels):
        assignments = _resolve_bins_to_shards(level, assignments)
    assignments = assignments.union(_resolve_bins_to_shards(preassigned, root_level))
    return materialize(assignments.select("item", col("bins")[0].alias("shard")))


def _compute_load_offsets(
    preassigned_loads: Sequence[int], remaining_size: int
) -> np.ndarray:
    """Compute dummy loads, per unit of block size, that make blocks offset the preassigned groups.

    Blocks balanced independently could not correct the skew from a large group outside them.
    """
    loads = np.sort(np.array(preassigned_loads, float))
    target_load = np.min(
        (remaining_size + loads.cumsum()) / np.arange(1, len(loads) + 1)
    )
    fill_fractions = np.maximum(target_load - loads, 0) / remaining_size
    return fill_fractions.max() - fill_fractions


def _merge_partial_partitions(
    items: DataFrame,
    block_id: Column,
    num_shards: int,
    load_offsets: np.ndarray | None = None,
) -> DataFrame:
    """Merge the partial partitions in each block using Karmarkar-Karp differencing."""

    def merge_block(table: pa.Table) -> pa.Table:
        table = table.sort_by("item")
        partitions = table["loads"].combine_chunks()
        loads = partitions.flatten().to_numpy()
        dummy_partitions = (
            [] if load_offsets is None else [(load_offsets * loads.sum()).tolist()]
        )
        bins = difference(partitions.to_pylist() + dummy_partitions, num_shards)[
            : len(loads)
        ]
        totals = np.zeros(num_shards, np.int64)
        np.add.at(totals, bins, loads)
        return pa.table(
            {
                "item": table["item"],
                "block": table["block"],
                "bins": pa.ListArray.from_arrays(
                    partitions.offsets, bins.astype(np.int32)
                ),
                "loads": pa.array([totals.tolist()] + [None] * (len(table) - 1)),
            }
        )

    blocks = items.withColumn("block", block_id.cast("long")).groupBy("block")
    return materialize(blocks.applyInArrow(merge_block, _LEVEL_SCHEMA))


def _blocks_to_items(level: DataFrame) -> DataFrame:
    """Convert one level's blocks into input items for the next level."""
    return level.filter("loads IS NOT NULL").selectExpr("block AS item", "loads")


def _resolve_bins_to_shards(
    level: DataFrame, block_assignments: DataFrame
) -> DataFrame:
    """Map the block-local bins of a level's items to their final shards."""
    block_shards = block_assignments.selectExpr("item AS block", "bins AS shards")
    shard_ids = transform("bins", lambda bin_index: get("shards", bin_index))
    return level.join(block_shards, "block").select("item", shard_ids.alias("bins"))
