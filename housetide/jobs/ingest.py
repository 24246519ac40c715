"""The ingest job: append snapshot rows whose key is not yet in the lake.

Ingest is insert-only. Revisions to existing keys are ignored, and all rows of a new key are
loaded, regardless of how old its period is.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from housetide.functions.keys import all_not_null
from housetide.operators.joins import (
    null_safe_join,
    find_missing_keys,
    prefilter_by_key_hash,
    anti_join,
)
from housetide.schema import LAKE_KEY
from housetide.sources.lake import Append, Lake
from housetide.sources.scratch import materialize
from housetide.sources.sizing import estimate_file_count
from housetide.sources.snapshot import parse_feed_rows, read_snapshot, with_lake_key


class IngestResult(NamedTuple):
    """The input row count and resulting append of one ingest run."""

    rows_read: int
    append: Append


def find_new_rows(
    incoming: DataFrame, existing: DataFrame, match_null_keys: bool = True
) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing``.

    With ``match_null_keys`` the comparison is null-safe, so reloading the same rows adds nothing.
    Without it, keys containing a null never match, and their rows are always treated as new.
    """
    if not match_null_keys:
        existing = existing.filter(all_not_null(*LAKE_KEY))
    return null_safe_join(
        incoming, find_missing_keys(incoming, existing, LAKE_KEY), LAKE_KEY, "left_semi"
    )


def find_new_rows_in_small_batch(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Like ``find_new_rows``, but prefilter a much larger ``existing`` by the incoming keys."""
    return anti_join(
        incoming, prefilter_by_key_hash(existing, incoming, LAKE_KEY), LAKE_KEY
    )


def ingest(
    snapshot_path: str, lake: Lake, match_null_keys: bool = True
) -> IngestResult:
    """Load a text snapshot's new rows into the lake, or all rows if the lake is empty."""
    with lake.writing():
        return load_snapshot(snapshot_path, lake, match_null_keys)


def load_snapshot(
    snapshot_path: str, lake: Lake, match_null_keys: bool = True
) -> IngestResult:
    """Like ``ingest``, for callers that already hold the lake's write lock.

    A snapshot mostly repeats existing data, so non-key columns are parsed only for new rows.
    """
    snapshot = read_snapshot(lake.spark, snapshot_path)
    lines = snapshot.data_lines()
    line_count = snapshot.row_count
    if not lake.is_empty():
        lake.check_columns()
        new_lines = find_new_rows(with_lake_key(lines), lake.read(), match_null_keys)
        lines = materialize(new_lines.select("line_text"))
        line_count = lines.count()
    parsed_rows = parse_feed_rows(lines.repartition(estimate_file_count(line_count)))
    return IngestResult(snapshot.row_count, lake.append(parsed_rows))
