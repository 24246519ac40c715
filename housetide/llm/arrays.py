"""Running array code in tasks, a bounded slice of rows at a time."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from housetide.session import runs_in_tasks

SLICE_BYTES = 1 << 19


def sliced_arrow_udf(
    function: Callable[[pa.Array], pa.Array],
    returns: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """A column function that maps Arrow arrays of at most ``slice_bytes``, or of one row."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, slices(batch, slice_bytes))

    return arrow_udf(apply, returns)


@runs_in_tasks
def slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices that hold at most ``slice_bytes`` each, or a single value."""
    if len(values) < 2 or values.nbytes <= slice_bytes:
        yield values
    else:
        half = len(values) // 2
        yield from slices(values[:half], slice_bytes)
        yield from slices(values[half:], slice_bytes)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings end to end, and the offsets at which each begins and ends."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def roots(parents: np.ndarray) -> np.ndarray:
    """The root of each node of a forest in which a root is its own parent."""
    while not np.array_equal(higher := parents[parents], parents):
        parents = higher
    return parents
