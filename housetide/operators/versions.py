"""Build SCD Type 2 version history from repeated observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, row_number, struct


def build_version_history(
    observations: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return one row per interval in which a key's tracked columns are unchanged (null-safe).

    ``observations`` has one row per key and time, so window partition size is bounded by the
    number of distinct times. Returns the keys, ``version_no``, the tracked columns, ``valid_from``
    and ``valid_to``, which is null for the current version.
    """
    window = Window.partitionBy(*keys).orderBy(time_col)
    state = struct(*tracked_cols)
    return (
        observations.withColumn("_changed", ~state.eqNullSafe(lag(state).over(window)))
        .filter("_changed")
        .select(
            *keys,
            row_number().over(window).alias("version_no"),
            *tracked_cols,
            col(time_col).alias("valid_from"),
            lead(time_col).over(window).alias("valid_to"),
        )
    )
