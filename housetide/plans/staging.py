"""The staging model: standardize the feed's column names and cast to exact types."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from housetide.functions.dates import to_utc_instant
from housetide.functions.numbers import to_exact_decimal
from housetide.schema import (
    COUNT_METRICS,
    DECIMAL_METRICS,
    DESCRIPTOR_TYPES,
    FEED_COLUMNS,
    METRICS,
)

# Abbreviations used in staged metric names.
_ABBREVIATIONS = {"percent": "pct", "adjusted": "adj", "average": "avg"}


def to_staged_name(feed_column: str) -> str:
    """Return the standardized name for a feed column."""
    return "_".join(_ABBREVIATIONS.get(word, word) for word in feed_column.split("_"))


def stage(feed: DataFrame) -> DataFrame:
    """Rename and cast the feed columns, keeping every row."""
    return with_exact_types(with_standard_names(feed))


def with_standard_names(feed: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Abbreviate column names, put current metrics before their counterparts, and widen integers.

    Columns outside the feed schema are dropped unless listed in ``extra_cols``.
    """
    source_names = {to_staged_name(name): name for name in FEED_COLUMNS}
    types = (
        DESCRIPTOR_TYPES
        | {
            metric: "bigint" if metric in COUNT_METRICS else "double"
            for metric in METRICS
        }
        | {"last_updated": "timestamp_ntz"}
    )
    cast_exprs = [
        f"CAST({source_names[name]} AS {types[name]}) AS {name}" for name in types
    ]
    return feed.selectExpr(*cast_exprs, *extra_cols)


def with_exact_types(df: DataFrame) -> DataFrame:
    """Cast any fractional metrics to decimals and ``last_updated`` to a UTC timestamp."""
    decimals = {
        name: to_exact_decimal(name) for name in df.columns if name in DECIMAL_METRICS
    }
    return df.withColumns(decimals | {"last_updated": to_utc_instant("last_updated")})
