"""The append-only Parquet lake of feed rows."""

import logging
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from housetide.schema import FEED_COLUMNS, FEED_SCHEMA, FEED_TYPES, KEY_SCHEMA, LAKE_KEY
from housetide.sources.lock import exclusive
from housetide.sources.scratch import write_table
from housetide.sources.storage import Storage

log = logging.getLogger(__name__)

_STAGE_PREFIX = "_append-"
_COMMIT_MARKER = "_SEALED"
_REPLACED = "_replaced"
# Object stores implement a move as a copy, so moving files sequentially is slow.
_MAX_CONCURRENT_MOVES = 16
# A sentinel for each key column type that sorts after any real value.
_NULL_SENTINELS = {
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-31 23:59:58.765432'",
    "bigint": "9223372036854775783",
    "string": "'~ absent'",
}


class UnreadableLakeError(RuntimeError):
    """Raised when the lake exists but its contents are incomplete or invalid."""


class Append(NamedTuple):
    """The result of an append: the ID that prefixes its file names, and its row count."""

    append_id: str
    row_count: int


class Lake:
    """A flat folder of Parquet files that any engine can read.

    An append is staged in a hidden folder, committed with a marker file, and then moved into
    place. If a run fails before the commit, its files are never visible; if it fails afterwards,
    the next writer completes the move. A partially written key is thus never treated as loaded.

    ``archive`` is the path of read-only Parquet data from previous loads that counts as part of
    the lake, which lets a lake start from existing history without copying it.
    """

    def __init__(self, spark: SparkSession, location: str, archive: str | None = None):
        self.spark = spark
        self.location = location
        self.archive = archive
        self._storage = Storage(spark, location)

    def is_empty(self) -> bool:
        """Return True only if the lake is missing or has no data files."""
        return not self._data_locations()

    def read(self, schema: str | StructType = FEED_SCHEMA) -> DataFrame:
        """Read all rows with an explicit schema."""
        return self._reader().schema(schema).parquet(*self._data_locations())

    def read_as_stored(self) -> DataFrame:
        """Read all rows with the inferred schema, which must include every feed column."""
        if self.is_empty():
            return self.read()
        df = self._reader().parquet(*self._data_locations())
        missing = set(FEED_COLUMNS) - {name.lower() for name in df.columns}
        if missing:
            raise UnreadableLakeError(
                f"{self.location} lacks the columns {sorted(missing)}"
            )
        return df.selectExpr(*FEED_COLUMNS)

    def check_columns(self) -> None:
        """Raise if any file is missing a key column, which ``read`` would fill with nulls.

        This check defaults missing columns to a sentinel and filters on it. Parquet statistics
        rule out the sentinel for valid files, so the scan reads little more than their footers.
        """
        self.read_as_stored()
        sentinels = {name: _NULL_SENTINELS[FEED_TYPES[name]] for name in LAKE_KEY}
        schema = StructType.fromDDL(KEY_SCHEMA)
        for field in schema:
            field.metadata = {"EXISTS_DEFAULT": sentinels[field.name]}
        has_sentinel = " OR ".join(
            f"{name} = {value}" for name, value in sentinels.items()
        )
        if (
            bad_file := self.read(schema)
            .filter(has_sentinel)
            .select("_metadata.file_path")
            .first()
        ):
            raise UnreadableLakeError(
                f"{bad_file[0]} lacks one of the columns {list(LAKE_KEY)}"
            )

    def read_append(self, append: Append) -> DataFrame:
        """Read the rows added by a single append."""
        reader = self._reader().schema(FEED_SCHEMA)
        return reader.parquet(self.location, pathGlobFilter=f"{append.append_id}-*")

    def files_with(self, condition: Column, schema: str = FEED_SCHEMA) -> list[str]:
        """Return the names of files with a matching row; raise if any is in the archive."""
        paths = (
            self.read(schema).filter(condition).select("_metadata.file_path").distinct()
        )
        lake_folder = self._storage.qualified(self.location)
        file_names = []
        for (path,) in paths.collect():
            folder, _, name = unquote(path).rpartition("/")
            if Storage(self.spark, folder).qualified(folder) != lake_folder:
                raise PermissionError(
                    f"{path} is only read; it is no file of {self.location}"
                )
            file_names.append(name)
        return sorted(file_names)

    def read_files(self, names: Sequence[str], schema: str = FEED_SCHEMA) -> DataFrame:
        """Read all rows from the named files."""
        return (
            self._reader()
            .schema(schema)
            .parquet(*(f"{self.location}/{name}" for name in names))
        )

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Hold the exclusive write lock for the block, first recovering any interrupted appends."""
        with exclusive(self._storage, self.location):
            for append_id in self._unfinished_appends():
                log.warning(
                    "Finishing the interrupted append in %s", self._stage(append_id)
                )
                self._move_in(append_id)
            yield

    def append(self, df: DataFrame, replacing: Sequence[str] = ()) -> Append:
        """Append the rows of ``df``, if any, as one file per partition. Call inside ``writing``.

        ``df`` is evaluated once and may depend on the lake itself. The same commit moves the
        files named in ``replacing`` to the hidden ``_replaced`` folder, where they are retained.
        """
        staging = self._storage.new_path(f"{self.location}/{_STAGE_PREFIX}")
        row_count = write_table(df, f"{staging.path}/rows").count()
        if row_count or replacing:
            self._storage.write_text(
                f"{staging.path}/{_REPLACED}", "\n".join(replacing)
            )
            self._storage.write_text(f"{staging.path}/{_COMMIT_MARKER}")
            self._move_in(staging.token)
        staging.discard()
        log.info("Appended %d rows to %s", row_count, self.location)
        return Append(staging.token, row_count)

    def _reader(self) -> DataFrameReader:
        if self._unfinished_appends():
            raise UnreadableLakeError(
                f"an append to {self.location} is unfinished; run it again"
            )
        return self.spark.read.options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False
        )

    def _data_locations(self) -> list[str]:
        locations = [self.archive] if self.archive else []
        if self._storage.holds_data(self.location):
            locations.append(self.location)
        return locations

    def _stage(self, append_id: str) -> str:
        return f"{self.location}/{_STAGE_PREFIX}{append_id}"

    def _unfinished_appends(self) -> list[str]:
        committed_ids = [
            staging.name.removeprefix(_STAGE_PREFIX)
            for staging in self._storage.glob(self._stage("*"))
            if self._storage.exists(f"{staging.path}/{_COMMIT_MARKER}")
        ]
        return [
            append_id for append_id in committed_ids if self._pending_moves(append_id)
        ]

    def _pending_moves(self, append_id: str) -> dict[str, str]:
        """Map source to target paths for the files that a committed append has yet to move."""
        return self._files_to_set_aside(append_id) | self._files_to_add(append_id)

    def _files_to_set_aside(self, append_id: str) -> dict[str, str]:
        """Map replaced files to backup paths.

        Each attempt uses new names, since an interrupted move may have left a copy behind.
        """
        manifest_path = f"{self._stage(append_id)}/{_REPLACED}"
        if not self._storage.exists(manifest_path):
            return {}
        return {
            f"{self.location}/{name}": f"{self.location}/{_REPLACED}/{uuid4().hex}-{name}"
            for name in self._storage.read_text(manifest_path).splitlines()
            if self._storage.exists(f"{self.location}/{name}")
        }

    def _files_to_add(self, append_id: str) -> dict[str, str]:
        """Map staged files to their target paths in the lake.

        Existing targets are skipped, since an object store may leave a file in both places.
        """
        staged = self._storage.glob(f"{self._stage(append_id)}/rows/part-*")
        moves = {
            file.path: f"{self.location}/{append_id}-{file.name}" for file in staged
        }
        return {
            path: target
            for path, target in moves.items()
            if not self._storage.exists(target)
        }

    def _move_in(self, append_id: str) -> None:
        moves = self._pending_moves(append_id)
        for folder in {target.rpartition("/")[0] for target in moves.values()}:
            self._storage.make_folder(folder)
        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(self._storage.move, moves, moves.values()))
