"""Validation of text snapshots to catch lines that permissive parsing would silently corrupt."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, size, when

from housetide.functions.cells import NULL_MARKER, is_blank
from housetide.schema import FEED_COLUMNS, LAKE_KEY
from housetide.session import run_concurrently
from housetide.sources.scratch import materialize, write_table
from housetide.sources.snapshot import (
    raw_field_sql,
    is_feed_header,
    with_parsed_columns,
)
from housetide.sources.storage import Storage

ERROR_COLUMNS = ("file_name", "line_no", "fault", "cell_count", "bad_column")


def validate_lines(lines_df: DataFrame, quarantine: str, accepted: str) -> DataFrame:
    """Quarantine invalid lines, write valid lines as typed rows, and return the errors.

    Parsing costs far more than writing, so the parsed lines are materialized once for both outputs.
    Nothing is written if either location already exists.
    """
    for location in (quarantine, accepted):
        if Storage(lines_df.sparkSession, location).exists(location):
            raise FileExistsError(f"{location} exists already")
    parsed_df = materialize(inspect_lines(lines_df))
    invalid_df = parsed_df.filter("fault IS NOT NULL").select(
        *ERROR_COLUMNS, "line_text"
    )
    valid_df = parsed_df.filter("fault IS NULL AND line_no != 1").selectExpr(
        *FEED_COLUMNS
    )
    outputs = run_concurrently(
        lines_df.sparkSession,
        {
            "faulty": partial(write_table, invalid_df, quarantine),
            "sound": partial(write_table, valid_df, accepted),
        },
    )
    return outputs["faulty"].select(*ERROR_COLUMNS)


def inspect_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into typed columns and record its first error, if any, in ``fault``.

    Line 1 is only checked for ``bad_header``. Other lines can fail with ``blank``, ``cell_count``
    (wrong number of fields), ``bad_cell`` (unparseable value) or ``missing_key``. For the last two,
    ``bad_column`` names the leftmost failing column. Only invalid lines retain their raw text.
    """
    parse_error_conditions = {
        name: f"{name} IS NULL AND {raw_field_sql(name)} NOT IN ('', '{NULL_MARKER}')"
        for name in FEED_COLUMNS
    }
    validation_columns = {
        "cell_count": size("cells"),
        "bad_cell": _first_matching_case(parse_error_conditions),
        "missing_key": _first_matching_case(
            {name: f"{name} IS NULL" for name in LAKE_KEY}
        ),
    }
    error_type = (
        when(col("line_no") == 1, when(~is_feed_header("line_text"), "bad_header"))
        .when(is_blank("line_text"), "blank")
        .when(col("cell_count") != len(FEED_COLUMNS), "cell_count")
        .when(col("bad_cell").isNotNull(), "bad_cell")
        .when(col("missing_key").isNotNull(), "missing_key")
    )
    bad_column = "CASE fault WHEN 'bad_cell' THEN bad_cell WHEN 'missing_key' THEN missing_key END"
    return (
        with_parsed_columns(lines_df)
        .withColumns(validation_columns)
        .withColumn("fault", error_type)
        .withColumn("bad_column", expr(bad_column))
        .withColumn("line_text", expr("IF(fault IS NULL, NULL, line_text)"))
        .selectExpr(*ERROR_COLUMNS, "line_text", *FEED_COLUMNS)
    )


def _first_matching_case(conditions: Mapping[str, str]) -> Column:
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in conditions.items()
    )
    return expr(f"CASE {cases} END")
