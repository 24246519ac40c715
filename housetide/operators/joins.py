"""Joins on composite keys that may be null or skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from housetide.sources.scratch import materialize


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    extra_condition: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` with null-safe equality and an optional ``extra_condition``.

    The join keys must have the same names and types on both sides.

    Adaptive query execution splits a skewed key in ``left`` across tasks only when both sides come
    directly from a shuffle. A side just grouped by the same keys would reuse its partitioning and
    prevent that. Adding a hash as the first join key forces a separate shuffle, and lets the
    join's sorts compare a single number instead of the full composite key.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    predicates = [
        f"xxhash64({', '.join(aliases)}) = xxhash64({', '.join(aliases.values())})"
    ]
    predicates += [f"{key} <=> {alias}" for key, alias in aliases.items()]
    condition = expr(" AND ".join(predicates))
    if extra_condition is not None:
        condition &= extra_condition
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows of ``left`` with a null-safe key match in ``right``, keeping duplicates."""
    return null_safe_join(left, right.select(*keys).distinct(), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows of ``left`` with no null-safe key match in ``right``, keeping duplicates."""
    return null_safe_join(left, right.select(*keys).distinct(), keys, "left_anti")


def prefilter_by_key_hash(
    left: DataFrame, right: DataFrame, keys: Sequence[str | Column]
) -> DataFrame:
    """Approximate ``semi_join`` for a much smaller ``right``, allowing a few false positives.

    Only key hashes are materialized and compared. Spark can broadcast about a million hashes
    under its default threshold, which avoids shuffling ``left``.
    """
    hashes = materialize(right.select(xxhash64(*keys).alias("_hash")).distinct())
    return left.join(hashes, xxhash64(*keys) == col("_hash"), "left_semi")


def find_missing_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys of ``left`` that have no null-safe match in ``right``.

    This is faster than an anti join when ``right`` is much larger: its keys are deduplicated
    map-side, shuffled once and never sorted.
    """
    left_keys = left.selectExpr(*keys, "false AS _known")
    right_keys = right.selectExpr(*keys, "true AS _known")
    all_keys = (
        left_keys.union(right_keys).groupBy(*keys).agg(F.max("_known").alias("_known"))
    )
    return all_keys.filter("NOT _known").drop("_known")
