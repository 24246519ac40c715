"""Mix sources to target weights in fixed-size token blocks, using only built-in functions.

Blocks are apportioned among sources shard by shard with the Sainte-Laguë highest-quotient method,
so every shard matches the overall mix. Each source's documents are then shuffled with a seed and
concatenated into a token stream. Shards fill their quotas from the start of that stream, wrapping
around when it is exhausted.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    flatten,
    get,
    greatest,
    lag,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from housetide.llm.apportionment import apportion
from housetide.llm.expressions import count_at_most, pack_rows, unpack_rows
from housetide.llm.lineup import assign_shuffled_offsets
from housetide.operators.joins import null_safe_join
from housetide.operators.ranking import weight_below
from housetide.sources.scratch import materialize


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    budget: float = 1.0,
    max_repeats: int = 1,
    shards: int = 24,
    block_tokens: int = 32,
    seed: int = 0,
    source_column: str = "source",
    id_column: str = "doc_id",
) -> DataFrame:
    """Annotate each document with its contribution to a mix of ``budget`` times the corpus tokens.

    ``weights`` has the columns ``source`` and ``weight``. Each source is capped at ``max_repeats``
    epochs, and any excess is redistributed to the other sources by weight. The added columns are:

    - ``size``, ``source_size`` and ``target``: the document's token count, and its source's total
      and target token counts;
    - ``pieces``: the selected token ranges, as structs of ``shard``, ``start`` and ``tokens``;
    - ``taken``: the selected token count, including repeats. Per source, this sums to the target
      in whole blocks.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and
    multiple weights for one source are summed. A null or negative size counts as 0. Duplicate rows
    and rows with a null id are treated as separate documents. Tied quotients go to the source that
    sorts first, and empty input produces empty output. ``docs`` is read twice.
    """
    if budget < 0 or min(max_repeats, shards, block_tokens) < 1:
        raise ValueError(
            "budget must not be negative, and the counts must be at least 1"
        )
    packed_df = pack_rows(
        docs,
        id=col(id_column),
        source=col(source_column),
        size=greatest(size.cast("long"), lit(0)),
    )
    offsets = assign_shuffled_offsets(packed_df, "source", "size", ["id", "size"], seed)
    targets_df = _compute_source_targets(
        offsets.totals.toDF("source", "source_size"), weights, budget, max_repeats
    )
    shard_ends_df = (
        allocate_block_quotas(targets_df, shards, block_tokens)
        .groupBy("source")
        .agg(
            sort_array(collect_list(col("blocks_so_far") * block_tokens)).alias("ends")
        )
    )
    allocations_df = materialize(
        null_safe_join(targets_df, shard_ends_df, ["source"], "left")
    )
    selected_tokens = aggregate(
        "pieces", lit(0).cast("long"), lambda acc, segment: acc + segment.tokens
    )
    mixed_df = (
        null_safe_join(offsets.rows, allocations_df, ["source"])
        .withColumn("pieces", _pieces(max_repeats, shards))
        .withColumn("taken", selected_tokens)
    )
    return unpack_rows(mixed_df, "size", "source_size", "target", "taken", "pieces")


def expand_to_whole_documents(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row of ``mix_sources`` output ``taken / size`` times, rounded half up.

    At most one document per source needs rounding. Documents with no tokens are dropped.
    """
    num_copies = expr("CAST(IF(size > 0, (2 * taken + size) DIV (2 * size), 0) AS INT)")
    return unpack_rows(
        pack_rows(mixed_docs, copy=explode(array_repeat(lit(0), num_copies)))
    )


def allocate_block_quotas(
    targets: DataFrame, shards: int, block_tokens: int
) -> DataFrame:
    """Return the ``blocks`` and cumulative ``blocks_so_far`` for each ``source`` and ``shard``.

    ``targets`` holds each source's ``target`` in tokens. Shard sizes differ by at most one block.
    """
    total_tokens = (
        targets.agg(F.sum(col("target").cast("decimal(28,3)"))).first()[0] or 0
    )
    total_blocks = math.floor(float(total_tokens) / block_tokens + 0.5)
    cumulative_blocks = [
        total_blocks * (shard + 1) // shards for shard in range(shards)
    ]
    apportioned_df = apportion(
        targets.selectExpr("source AS party", "target AS votes"), cumulative_blocks
    )
    previous_blocks = lag("seats", default=0).over(
        Window.partitionBy("party").orderBy("house")
    )
    return apportioned_df.select(
        col("party").alias("source"),
        col("house").alias("shard"),
        (col("seats") - previous_blocks).alias("blocks"),
        col("seats").alias("blocks_so_far"),
    )


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign weights from a repeating pattern to sources sorted by code point, nulls last."""
    source = col(source_column)
    sort_key = struct(source.isNull().alias("last"), source.alias("source"))
    sources_df = docs.select(
        sort_key.alias("name"), lit(1).cast("long").alias("one")
    ).distinct()
    pattern_index = (col("weight_below") % len(pattern)).cast("int")
    ranked_df = weight_below(sources_df, [], "name", "one")
    return ranked_df.select(
        "name.source", get(lit(list(pattern)), pattern_index).alias("weight")
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    # Decimal sums are order-independent, which keeps reruns bit-for-bit reproducible.
    weight_sum = F.sum(col("weight").cast("decimal(28,12)")).alias("weight")
    positive_weights_df = weights.filter("weight > 0").groupBy("source").agg(weight_sum)
    sources_df = materialize(
        null_safe_join(sizes, positive_weights_df, ["source"], "left")
    )
    cap = col("source_size") * max_repeats
    weight = coalesce("weight", lit(0))

    tokens_per_weight, previous_capped_count = 0.0, -1
    while True:
        is_capped = weight * tokens_per_weight > cap
        total_tokens, capped_count, capped_tokens, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count <= previous_capped_count or not uncapped_weight:
            break
        tokens_per_weight = (budget * total_tokens - capped_tokens) / float(
            uncapped_weight
        )
        previous_capped_count = capped_count
    target = least(weight * tokens_per_weight, cap.cast("double"))
    return sources_df.select("source", "source_size", target.alias("target"))


def _pieces(max_repeats: int, shards: int) -> Column:
    """Split a document's token range in each epoch at the shard boundaries in ``ends``."""

    def build_epoch_segments(epoch: Column) -> Column:
        start = epoch * col("source_size") + col("offset")
        end = start + col("size")

        def build_segment(shard: Column) -> Column:
            low = greatest(start, get("ends", shard - 1))
            high = least(end, coalesce(get("ends", shard), low))
            return struct(
                shard.alias("shard"),
                (low - start).alias("start"),
                (high - low).alias("tokens"),
            )

        shard_ids = sequence(
            *(count_at_most(col("ends"), offset, shards) for offset in (start, end))
        )
        return F.filter(
            transform(shard_ids, build_segment), lambda segment: segment.tokens > 0
        )

    return flatten(
        transform(sequence(lit(0), lit(max_repeats - 1)), build_epoch_segments)
    )
