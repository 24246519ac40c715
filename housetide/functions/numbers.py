"""Numeric validity checks and decimal arithmetic that preserves nine decimal places."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from housetide.schema import DECIMAL_TYPE


def is_finite(*columns: str) -> Column:
    """Return true where no column is infinite or NaN. Spark orders NaN above infinity."""
    predicates = (
        f"{name} > double('-inf') AND {name} < double('inf')" for name in columns
    )
    return expr(" AND ".join(predicates))


def is_positive(*columns: str) -> Column:
    """Return true where every column is finite and positive."""
    return expr(
        " AND ".join(f"{name} > 0 AND {name} < double('inf')" for name in columns)
    )


def finite_or_null(column: str) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(column), col(column))


def positive_or_null(column: str) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    return when(is_positive(column), col(column))


def non_negative_or_null(column: str) -> Column:
    """Return the value if it is finite and non-negative, otherwise null."""
    return expr(f"IF({column} >= 0 AND {column} < double('inf'), {column}, NULL)")


def clamp(value: Column, limit: float) -> Column:
    """Clamp a value to ``[-limit, limit]``, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def median_of_sorted(column: str) -> Column:
    """Return the median of a sorted array (mean of the middle two if even), or null if empty."""
    lower = f"get({column}, int((size({column}) - 1) div 2))"
    upper = f"get({column}, int(size({column}) div 2))"
    return expr(f"({lower} + {upper}) / 2")


def to_exact_decimal(column: str) -> Column:
    """Convert a double to a decimal with scale 9. NaN and infinities become null; overflow raises.

    Spark's cast goes through a string. Most values scaled by 1e9 are integers that a double
    represents exactly, so arithmetic gives the same decimal faster. At magnitudes of 10^15 and
    above, Spark's string is not always the shortest representation, so the first of 15, 16 or 17
    significant digits that round-trips is used.

    Values with at most six decimal places skip decimal arithmetic entirely: they are expressed as
    an interval in microseconds, which casts directly to decimal seconds.
    """
    fits_scale_6 = f"abs({column}) < 4e6 AND rint({column} * 1e6) / 1e6 = {column}"
    interval = f"INTERVAL '0.000001' SECOND * bigint(rint({column} * 1e6))"
    fits_scale_9 = f"abs({column}) < 4e6 AND {_has_nine_places(column)}"
    unscaled_value = f"CAST(bigint(rint({column} * 1e9)) AS decimal(28,0))"
    candidate_strings = (
        f"transform(array('%.14e', '%.15e', '%.16e'), f -> format_string(f, {column}))"
    )
    shortest_round_trip = (
        f"filter({candidate_strings}, spelling -> double(spelling) = {column})[0]"
    )
    return expr(
        f"CASE WHEN {fits_scale_6} THEN CAST({interval} AS {DECIMAL_TYPE}) "
        f"WHEN {fits_scale_9} THEN {unscaled_value} * 0.000000001BD "
        f"WHEN abs({column}) >= 1e15 AND abs({column}) < double('inf') "
        f"THEN CAST({shortest_round_trip} AS {DECIMAL_TYPE}) ELSE CAST({column} AS {DECIMAL_TYPE}) END"
    )


def round_to_nine_places(column: str) -> Column:
    """Round a double so that it compares and sorts exactly like its ``to_exact_decimal`` value.

    A double is half the size in a shuffle, and only the rare values with more than nine decimal
    places need a decimal cast. The cast is wrapped in a lambda to stop Spark's codegen from fusing
    the casts for all metrics into one method too large for the JVM to compile.
    """
    rounded = f"transform(array({column}), figure -> double(CAST(figure AS {DECIMAL_TYPE})))[0]"
    return expr(
        f"IF({column} IS NULL OR {_has_nine_places(column)}, {column}, {rounded})"
    )


def decimal_mean(total: str, count: str) -> Column:
    """Divide a decimal total by a count, rounding once to nine places (half away from zero).

    Most report groups contain a single row and skip the slow decimal division.
    """
    return expr(f"IF({count} > 1, CAST({total} / {count} AS {DECIMAL_TYPE}), {total})")


def percent(fraction: Column) -> Column:
    """Multiply a decimal fraction by 100. The narrowing cast avoids losing three decimal places."""
    return (fraction.cast("decimal(34,9)") * 100).cast(DECIMAL_TYPE)


def _has_nine_places(column: str) -> str:
    """Return a SQL predicate matching finite doubles with at most nine decimal places."""
    return f"rint({column} * 1e9) / 1e9 - {column} = 0"
