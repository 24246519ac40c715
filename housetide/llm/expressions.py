"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    get,
    lit,
    make_valid_utf8,
    regexp_count,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("long")


def pack_rows(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions with working columns."""
    return df.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in working_cols.items())
    )


def unpack_rows(packed: DataFrame, *result_cols: str) -> DataFrame:
    """Undo ``pack_rows`` and append ``result_cols``, replacing input columns of the same name."""
    input_cols = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return packed.select(
        *(col("row")[name].alias(name) for name in input_cols), *result_cols
    )


def join_by_struct(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Inner join on a struct key so that a later window over that key needs no second shuffle.

    Spark implicitly casts structs that differ only in field nullability, and then loses track of
    the partitioning by the join key. Casting before the join avoids this.
    """
    return left.withColumn(
        join_key, col(join_key).cast(right.schema[join_key].dataType)
    ).join(right, join_key)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive scan of an integer array with an associative ``combine``, from zero.

    Appending to an array copies it, so the scan uses about sqrt(n) chunks of sqrt(n) values.
    """
    zero = lit(0).cast("long")

    def scan(items: Column, initial: Column) -> Column:
        return aggregate(
            items,
            array(initial),
            lambda acc, item: concat(acc, array(combine(element_at(acc, -1), item))),
        )

    def scan_in_chunks(items: Column) -> Column:
        chunk_size = (sqrt(size(items)) + 1).cast("int")

        def get_chunk(index: Column) -> Column:
            return F.slice(items, index * chunk_size + 1, chunk_size)

        indices = sequence(lit(0), chunk_size - 1)
        totals = transform(
            indices, lambda index: aggregate(get_chunk(index), zero, combine)
        )
        scanned = transform(
            scan(totals, zero),
            lambda initial, index: F.slice(
                scan(get_chunk(index), initial), 2, chunk_size
            ),
        )
        return flatten(scanned)

    return let(values, scan_in_chunks)


def count_at_most(sorted_values: Column, value: Column, max_length: int) -> Column:
    """Count the elements of an ascending array that are at most ``value``, by binary search."""
    strides = [1 << bit for bit in reversed(range(max(max_length, 1).bit_length()))]
    return aggregate(
        lit(strides),
        lit(0),
        lambda count, stride: when(
            get(sorted_values, count + stride - 1) <= value, count + stride
        ).otherwise(count),
    )
