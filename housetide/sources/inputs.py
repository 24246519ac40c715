"""Readers for the input tables used by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from housetide.schema import DELIVERY_SCHEMA, FEED_SCHEMA
from housetide.sources.lake import Lake
from housetide.sources.scratch import new_run_folder
from housetide.sources.seed import STATE_SCHEMA, write_states
from housetide.sources.snapshot import land_snapshot

LINE_SCHEMA = "file_name string, line_no bigint, line_text string"
SELECTION_SCHEMA = (
    "filter_id bigint, state_names array<string>, region_names array<string>, "
    "date_from date, date_to date, measure_name string"
)


class Inputs:
    """A folder that holds each table as a Parquet file or directory named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def location(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.data_dir}/{table}.parquet"

    def lake(self) -> DataFrame:
        """Read the feed rows written by previous loads."""
        return self._read("market_lake", FEED_SCHEMA)

    def deliveries(self) -> DataFrame:
        """Read the typed weekly deliveries not yet loaded, identified by ``delivered_at``."""
        return self._read("market_deliveries", DELIVERY_SCHEMA)

    def snapshot_lines(self) -> DataFrame:
        """Read the latest snapshot as numbered lines of text."""
        return self._read("snapshot_lines", LINE_SCHEMA)

    def states(self) -> DataFrame:
        """Read the manually maintained state lookup table."""
        return self._read("state_lookup", STATE_SCHEMA)

    def selections(self) -> DataFrame:
        """Read the dashboard filters saved by users."""
        return self._read("dashboard_filters", SELECTION_SCHEMA)

    def growable_lake(self) -> Lake:
        """Create a lake that appends to a new folder, with ``market_lake`` as read-only archive."""
        return Lake(
            self.spark, new_run_folder(self.spark, "lake"), self.location("market_lake")
        )

    def snapshot_files(self) -> str:
        """Write the snapshot as gzip text files and return their location."""
        location = new_run_folder(self.spark, "snapshot")
        land_snapshot(self.snapshot_lines(), location)
        return location

    def states_file(self) -> str:
        """Write the state lookup table as a CSV file and return its location."""
        location = new_run_folder(self.spark, "states")
        write_states(self.states(), location)
        return location

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.location(table))
