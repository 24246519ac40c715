"""CSV I/O for the manually maintained state lookup table."""

from pyspark.sql import DataFrame, SparkSession

from housetide.sources.us_states import DIVISIONS

STATE_SCHEMA = "state_code_id string, state_name string, region string, division string"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def default_states(spark: SparkSession) -> DataFrame:
    """The fifty US states and the District of Columbia."""
    rows = [
        (*state, *area)
        for area, states in DIVISIONS.items()
        for state in states.items()
    ]
    return spark.createDataFrame(rows, STATE_SCHEMA).coalesce(1)


def read_states(spark: SparkSession, location: str) -> DataFrame:
    """Read the lookup table as four string columns, with no type inference or null values."""
    return spark.read.csv(
        location, STATE_SCHEMA, multiLine=True, **_CSV_OPTIONS
    ).fillna("")


def write_states(states: DataFrame, location: str) -> None:
    """Write the lookup table, one row per state, as a single CSV file for manual editing."""
    states.coalesce(1).write.csv(location, quoteAll=True, **_CSV_OPTIONS)
