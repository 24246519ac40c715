"""A merge-on-read table of plain Parquet folders, in which upserts write only changed keys."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lit

from housetide.operators.joins import null_safe_join, semi_join, anti_join
from housetide.sources.scratch import materialize, write_table
from housetide.sources.storage import Storage

BatchId = int | str | None


class MergeTable:
    """A single-writer table stored as a base folder plus one delta folder per subsequent write.

    Each delta contains all rows for the keys it changes, and readers take each key from its latest
    write. Data files are immutable. A manifest records the committed folders and the last applied
    ``batch``, so failed writes are never visible and a replayed batch is skipped.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: str, key: Sequence[str]
    ):
        self.spark = spark
        self.location = location
        self.schema = schema
        self.key = list(key)
        self._storage = Storage(spark, location)
        initial_version = {"number": 0, "batch": None, "folders": []}
        self._version = _read_latest_version(self._storage, location) or initial_version

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "MergeTable":
        """Open an existing table using its stored schema and key."""
        if not (version := _read_latest_version(Storage(spark, location), location)):
            raise FileNotFoundError(f"{location} holds no table")
        return cls(spark, location, version["schema"], version["key"])

    def exists(self) -> bool:
        """Return True if at least one write has been committed."""
        return self._version["number"] > 0

    def has_applied(self, batch: BatchId) -> bool:
        """Return True if ``batch`` produced the current version."""
        return batch is not None and batch == self._version["batch"]

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by ``keys`` on a subset of the key columns.

        Folders are filtered before merging, so there is no shuffle if the keys can be broadcast.
        """

        def scan(folders: Sequence[str]) -> DataFrame:
            reader = self.spark.read.schema(
                f"{self.schema}, _write int, _removed boolean"
            )
            df = reader.parquet(
                *(f"{self.location}/data/{folder}" for folder in folders)
            )
            return df if keys is None else semi_join(df, keys, keys.columns)

        df = scan(self._version["folders"][:1])
        if delta_folders := self._version["folders"][1:]:
            deltas = scan(delta_folders)
            latest = deltas.groupBy(*self.key).agg(F.max("_write").alias("_write"))
            upserts = null_safe_join(
                deltas.filter("NOT _removed"), latest, latest.columns, "left_semi"
            )
            df = anti_join(df, deltas, self.key).union(upserts)
        return df.drop("_write", "_removed")

    def merge(
        self,
        changes: DataFrame,
        resolve: Callable[[DataFrame], DataFrame],
        batch: BatchId = None,
    ) -> None:
        """Upsert ``changes``, using ``resolve`` to merge them with stored rows of the same keys."""
        if not self.exists():
            self.replace(resolve(changes), batch)
        elif not self.has_applied(batch):
            existing = materialize(
                self.read(materialize(changes.select(*self.key).distinct()))
            )
            self.exchange(existing, resolve(existing.unionByName(changes)), batch)

    def exchange(
        self, old_df: DataFrame, new_df: DataFrame, batch: BatchId = None
    ) -> None:
        """Replace ``old_df`` with ``new_df``, writing only the keys whose rows differ.

        ``old_df`` must contain all current rows for every key in either DataFrame.
        """
        columns = old_df.columns
        counts = materialize(
            old_df.withColumn("_is_new", lit(False))
            .unionByName(new_df.withColumn("_is_new", lit(True)))
            .groupBy(*columns)
            .agg(
                count_if("_is_new").alias("_new"), expr("count_if(NOT _is_new) AS _old")
            )
        )
        changed = semi_join(counts, counts.filter("_new != _old"), self.key)
        # A key with no remaining rows gets a tombstone, which masks its previous rows.
        delete_candidates = counts.filter("_new = 0").select(
            *self.key, lit(True).alias("_removed")
        )
        tombstones = anti_join(
            delete_candidates.distinct(), counts.filter("_new > 0"), self.key
        )
        upserts = changed.selectExpr(
            *columns, "explode(array_repeat(false, int(_new))) AS _removed"
        )
        delta = upserts.unionByName(tombstones, allowMissingColumns=True).hint(
            "rebalance"
        )
        self._publish(self._version["folders"], delta, batch)

    def replace(self, df: DataFrame, batch: BatchId = None) -> None:
        """Overwrite the table with ``df``."""
        self._publish([], df, batch)

    def compact(self) -> None:
        """Compact the base and deltas into a new base, so that reads are a plain scan again."""
        self.replace(self.read(), self._version["batch"])

    def superseded_folders(self) -> list[str]:
        """List unreferenced data folders, which can be deleted once no job is using the table."""
        folders = self._storage.glob(f"{self.location}/data/*")
        return [
            folder.path
            for folder in folders
            if folder.name not in self._version["folders"]
        ]

    def _publish(
        self, active_folders: list[str], df: DataFrame, batch: BatchId
    ) -> None:
        version_number = self._version["number"] + 1
        folder = self._storage.new_path(f"{self.location}/data/")
        if write_table(
            df.withColumn("_write", lit(version_number)), folder.path
        ).isEmpty():
            folder.discard()
        else:
            active_folders = [*active_folders, folder.token]
        version = {"number": version_number, "batch": batch, "folders": active_folders}
        version |= {"schema": self.schema, "key": self.key}
        temp_path = f"{self.location}/versions/{folder.token}.draft"
        self._storage.write_text(temp_path, json.dumps(version))
        self._storage.move(
            temp_path, f"{self.location}/versions/{version_number:010d}.json"
        )
        self._version = version


def _read_latest_version(storage: Storage, location: str) -> dict | None:
    manifests = storage.glob(f"{location}/versions/*.json")
    return json.loads(storage.read_text(manifests[-1].path)) if manifests else None
