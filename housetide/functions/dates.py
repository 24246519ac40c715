"""Calendar arithmetic on timezone-naive (``timestamp_ntz``) timestamps."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, to_date, trunc

from housetide.schema import WEEKS_IN_DURATION

DAYS_PER_YEAR = 365.25
WEEKS_PER_YEAR = DAYS_PER_YEAR / 7

_EPOCH_MONDAY = "DATE'1970-01-05'"


def clock_value(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. ``F.lit(moment)`` would apply the system time zone."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def period_start(column: str, grain: str) -> Column:
    """Truncate a column to the first day of its ``week``, ``month``, ``quarter`` or ``year``."""
    return trunc(to_date(column), grain)


def truncate_to_week(column: str) -> Column:
    """Return the Monday on or before a timestamp."""
    return period_start(column, "week")


def truncate_to_month(column: str) -> Column:
    """Return the first day of a timestamp's calendar month."""
    return period_start(column, "month")


def week_number(week_start_col: str) -> Column:
    """Return a Monday's week index since 1970-01-05. Missing weeks appear as gaps in the index."""
    return expr(f"datediff({week_start_col}, {_EPOCH_MONDAY}) div 7")


def week_number_to_monday(column: str) -> Column:
    """Convert a week index to its Monday. This is the inverse of ``week_number``."""
    return expr(f"date_add({_EPOCH_MONDAY}, int(7 * {column}))")


def weeks_in_duration(duration_col: str = "duration") -> Column:
    """Map a duration label to its window length in weeks, or null if the label is unknown."""
    when_clauses = " ".join(
        f"WHEN '{label}' THEN {weeks}" for label, weeks in WEEKS_IN_DURATION.items()
    )
    return expr(f"CASE {duration_col} {when_clauses} END")


def to_utc_instant(column: str) -> Column:
    """Convert a ``timestamp_ntz`` column to an instant, interpreting it as UTC.

    A plain cast would interpret it in the session time zone.
    """
    since_epoch = f"{column} - TIMESTAMP_NTZ'1970-01-01 00:00:00'"
    return expr(f"timestamp_seconds(CAST({since_epoch} AS decimal(20,6)))")
