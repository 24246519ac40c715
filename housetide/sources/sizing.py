"""Output file sizing for feed rows."""

import math

# About 100 MB of Parquet.
ROWS_PER_FILE = 2_000_000
MIN_FILES = 8


def estimate_file_count(row_count: int) -> int:
    """Return the file count for the target size, with a minimum to keep small writes parallel."""
    return max(MIN_FILES, math.ceil(row_count / ROWS_PER_FILE))
