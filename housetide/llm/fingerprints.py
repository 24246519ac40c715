"""Document fingerprints and span comparisons based on polynomial prefix hashes.

The hashes of all prefixes of a text are computed in a single pass. Any two spans can then be
compared in constant time, and the longest common extension is found by binary search. The hashes
are 64-bit with fixed bases, so they resist accidental collisions but not adversarial ones.

Positions are zero-based code point offsets, and null text is treated as empty. The column functions
process texts of any length without truncation. They are row-wise and require no shuffle, so
duplicate rows get identical results and empty input produces empty output.
"""

from bisect import bisect_left
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from housetide.llm.arrays import sliced_arrow_udf
from housetide.llm.expressions import text_or_empty
from housetide.session import runs_in_tasks

# The two largest primes below 2^32, and the polynomial base used with each.
MODULI = (4_294_967_291, 4_294_967_279)
BASES = (2_654_435_761, 2_246_822_519)

_POWERS_CHUNK_SIZE = 1 << 21


def fingerprint(text: Column | str) -> Column:
    """Return ``<length>:<hash>``, where the hash is 16 hex digits covering both moduli."""
    return _row_wise_udf(lambda hasher, value: hasher(value).fingerprint(), "string")(
        text_or_empty(text)
    )


def compare_texts(text: Column | str, *others: Column | str) -> Column:
    """Return an array comparing ``text`` with itself and then with each of ``others``.

    Each entry holds the other text's ``fingerprint``, the common ``prefix`` length, the common
    ``suffix`` length excluding that prefix, and ``likeness``, the fraction of the longer text
    covered by the two. ``likeness`` is 1 only for identical texts, including two empty ones.
    """

    def compare(hasher: PrefixHasher, texts: list[str]) -> list[tuple]:
        reference = hasher(texts[0])
        all_hashes = chain([reference], map(hasher, texts[1:]))
        return [
            (other.fingerprint(), *reference.shared_ends(other)) for other in all_hashes
        ]

    return_type = (
        "array<struct<fingerprint string, prefix long, suffix long, likeness double>>"
    )
    return _row_wise_udf(compare, return_type)(
        array(*map(text_or_empty, (text, *others)))
    )


def probe_spans(left: Column | str, right: Column | str, probes: Column) -> Column:
    """Compare spans given as an array of ``left_start``, ``right_start`` and ``length`` structs.

    Each result holds whether the two spans are ``equal`` and the longest common ``extension`` from
    their start positions. An out-of-bounds span is never equal. A probe with a null or negative
    field returns null, and a null array returns an empty array.
    """

    def evaluate_probes(hasher: PrefixHasher, row: dict) -> list[tuple | None]:
        left_hashes = hasher(row["left"])
        right_hashes = hasher(row["right"])

        def evaluate_probe(probe: dict | None) -> tuple | None:
            args = [
                (probe or {}).get(name)
                for name in ("left_start", "right_start", "length")
            ]
            if None in args or min(args) < 0:
                return None
            return left_hashes.span_equals(right_hashes, *args), left_hashes.extension(
                right_hashes, *args[:2]
            )

        return [evaluate_probe(probe) for probe in row["probes"] or ()]

    texts = text_or_empty(left).alias("left"), text_or_empty(right).alias("right")
    return_type = "array<struct<equal boolean, extension long>>"
    return _row_wise_udf(evaluate_probes, return_type)(
        struct(*texts, probes.alias("probes"))
    )


class PrefixHashes:
    """Prefix hashes of a text. Per modulus, entry i sums ``code_point[j] * base**j`` for j < i."""

    def __init__(self, sums: np.ndarray, powers: np.ndarray):
        self.length = sums.shape[1] - 1
        self._sums = [memoryview(row) for row in sums]
        self._powers = [memoryview(row) for row in powers]

    def fingerprint(self) -> str:
        """Return the length and hashes of the full text."""
        hashes = (
            f"{sums[-1] % modulus:08x}" for sums, modulus in zip(self._sums, MODULI)
        )
        return f"{self.length}:{''.join(hashes)}"

    def span_equals(
        self, other: "PrefixHashes", start: int, other_start: int, length: int
    ) -> bool:
        """Return whether two spans match, aligning each hash by the other span's start offset."""
        if start + length > self.length or other_start + length > other.length:
            return False
        for row, modulus in enumerate(MODULI):
            sums = self._sums[row]
            other_sums = other._sums[row]
            span_hash = (sums[start + length] - sums[start]) * other._powers[row][
                other_start
            ]
            other_hash = (
                other_sums[other_start + length] - other_sums[other_start]
            ) * self._powers[row][start]
            if (span_hash - other_hash) % modulus:
                return False
        return True

    def extension(self, other: "PrefixHashes", start: int, other_start: int) -> int:
        """Return the length of the longest common extension from the two start positions."""
        limit = min(self.length - start, other.length - other_start)
        return _binary_search_length(
            limit, lambda n: self.span_equals(other, start, other_start, n)
        )

    def shared_ends(self, other: "PrefixHashes") -> tuple[int, int, float]:
        """Return the common prefix and suffix lengths and their fraction of the longer text.

        The suffix never overlaps the prefix.
        """
        min_length, max_length = sorted((self.length, other.length))
        prefix = self.extension(other, 0, 0)
        suffix = _binary_search_length(
            min_length - prefix,
            lambda n: self.span_equals(other, self.length - n, other.length - n, n),
        )
        return prefix, suffix, (prefix + suffix) / max_length if max_length else 1.0


@runs_in_tasks
class PrefixHasher:
    """Computes prefix hashes, caching a table of powers that grows to fit the longest text."""

    def __init__(self):
        self._moduli = np.array(MODULI, np.uint64)[:, None]
        self._powers = np.ones((len(MODULI), 1), np.uint32)

    def __call__(self, text: str) -> PrefixHashes:
        while self._powers.shape[1] <= len(text):
            multiplier = (
                self._powers[:, -1:]
                * np.array(BASES, np.uint64)[:, None]
                % self._moduli
            )
            next_powers = (
                self._powers[:, :_POWERS_CHUNK_SIZE] * multiplier % self._moduli
            )
            self._powers = np.hstack([self._powers, next_powers.astype(np.uint32)])
        sums = np.zeros((len(MODULI), len(text) + 1), np.uint64)
        terms = sums[:, 1:]
        terms[:] = np.frombuffer(text.encode("utf-32-le"), "<u4")
        terms *= self._powers[:, : len(text)]
        terms %= self._moduli
        np.cumsum(sums, axis=1, out=sums)
        return PrefixHashes(sums, self._powers)


def _binary_search_length(limit: int, predicate: Callable[[int], bool]) -> int:
    """Return the largest length up to ``limit`` that satisfies ``predicate``.

    The predicate must be monotonic: once false, it stays false for all greater lengths.
    """
    return bisect_left(
        range(1, limit + 1), True, key=lambda length: not predicate(length)
    )


def _row_wise_udf(func: Callable, return_type: str) -> Callable[[Column], Column]:
    hasher = PrefixHasher()
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(values: pa.Array) -> pa.Array:
        return pa.array(
            [func(hasher, value) for value in values.to_pylist()], arrow_type
        )

    return sliced_arrow_udf(process_batch, return_type)
