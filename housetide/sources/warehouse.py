"""Parquet tables registered in a single database of the session catalog."""

from collections.abc import Sequence
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from housetide.sources.scratch import new_run_folder
from housetide.sources.sizing import ROWS_PER_FILE
from housetide.sources.storage import Storage

DEFAULT_DATABASE = "housetide"

# Commit marker for a completed write. It also stores the table's schema as DDL.
_LAYOUT = "_LAYOUT"


class Warehouse:
    """A database that stores each table version in its own numbered directory."""

    def __init__(
        self, spark: SparkSession, location: str, database: str = DEFAULT_DATABASE
    ):
        self.spark = spark
        self._storage = storage = Storage(spark, location)
        self.location = storage.qualified(location)
        self.database = database
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) LOCATION :location",
            {"database": database, "location": self.location},
        )
        registered_uri = spark.catalog.getDatabase(database).locationUri
        if unquote(storage.qualified(registered_uri)) != unquote(self.location):
            raise ValueError(
                f"the database {database} already belongs to {registered_uri}"
            )

    @classmethod
    def for_one_run(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty, uniquely named warehouse in the shared directory."""
        return cls(
            spark,
            new_run_folder(spark, "warehouse"),
            f"{DEFAULT_DATABASE}_{uuid4().hex}",
        )

    def table(self, table: str) -> DataFrame:
        """Read a table by name, registering it first if it was written by an earlier session."""
        if not self.spark.catalog.tableExists(self._name(table)):
            self._point_at(table, self.folder(table))
        return self.spark.table(self._name(table))

    def register(self, table: str, location: str) -> None:
        """Give a name to Parquet data that exists already, leaving it where it is."""
        catalog = self.spark.catalog
        name = self._name(table)
        storage = Storage(self.spark, location)
        catalog.createTable(name, storage.qualified(location), "parquet")
        if storage.glob(f"{location}/*=*"):
            catalog.recoverPartitions(name)

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        unlisted: Sequence[str] = (),
    ) -> DataFrame:
        """Write a new table version, point the catalog entry at it, and return the table.

        Readers see the previous version until the write succeeds, and its files are retained for
        in-flight reads. ``unlisted`` columns are written but excluded from the table schema.
        """
        version_dirs = self._folders(table)
        version = (
            int(version_dirs[-1].rpartition("/")[2].partition("-")[0]) + 1
            if version_dirs
            else 1
        )
        version_dir = self._storage.new_path(
            f"{self.location}/{table}/{version:06d}-"
        ).path
        writer = df.write.option("maxRecordsPerFile", ROWS_PER_FILE)
        writer.parquet(version_dir, partitionBy=partition_by)
        ddl = f"({df.drop(*unlisted).schema.toNullable().toDDL()}) USING parquet"
        ddl += f" PARTITIONED BY ({partition_by})" if partition_by else ""
        self._storage.write_text(f"{version_dir}/_draft", ddl)
        self._storage.move(f"{version_dir}/_draft", f"{version_dir}/{_LAYOUT}")
        self._point_at(table, version_dir)
        return self.spark.table(self._name(table))

    def replace_partitions(
        self, table: str, df: DataFrame, partition_by: str
    ) -> DataFrame:
        """Overwrite only the partitions present in ``df`` and return the full table."""
        writer = df.write.options(
            partitionOverwriteMode="dynamic", maxRecordsPerFile=ROWS_PER_FILE
        )
        writer.parquet(self.folder(table), mode="overwrite", partitionBy=partition_by)
        self.spark.catalog.recoverPartitions(self._name(table))
        return self.table(table)

    def folder(self, table: str) -> str:
        """Return the directory of the table's current version."""
        if not (version_dirs := self._folders(table)):
            raise FileNotFoundError(f"{self.location} holds no table {table}")
        return version_dirs[-1]

    def superseded_folders(self) -> list[str]:
        """List directories of superseded or failed writes, safe to delete once no job uses them."""
        tables = self._storage.glob(f"{self.location}/*")
        current_dirs = {
            path for table in tables for path in self._folders(table.name)[-1:]
        }
        version_entries = self._storage.glob(f"{self.location}/*/{'[0-9]' * 6}-*")
        return [
            entry.path for entry in version_entries if entry.path not in current_dirs
        ]

    def _point_at(self, table: str, version_dir: str) -> None:
        """Register a version under a staging name, then rename it, to avoid partial reads."""
        name = self._name(table)
        staging_name = self._name(f"{table}_{uuid4().hex}")
        ddl = self._storage.read_text(f"{version_dir}/{_LAYOUT}")
        self.spark.sql(
            f"CREATE TABLE {staging_name} {ddl} LOCATION :folder",
            {"folder": version_dir},
        )
        if "PARTITIONED BY" in ddl:
            self.spark.catalog.recoverPartitions(staging_name)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(f"ALTER TABLE {staging_name} RENAME TO {name}")

    def _name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def _folders(self, table: str) -> list[str]:
        """List the directories of a table's committed versions, oldest first."""
        markers = self._storage.glob(f"{self.location}/{table}/*/{_LAYOUT}")
        return [marker.path.rpartition("/")[0] for marker in markers]
