"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct, xxhash64

from housetide.llm.arrays import sliced_arrow_udf
from housetide.llm.expressions import pack_rows, text_or_empty, unpack_rows
from housetide.llm.hamming import find_spanning_edges
from housetide.operators.components import connected_components
from housetide.operators.joins import null_safe_join
from housetide.operators.ranking import first_row_per_group
from housetide.session import runs_in_tasks
from housetide.sources.scratch import materialize

_HASH_SEED = 42


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half the XXH64 hashes of the word shingles.

    Text is split on ASCII whitespace and only A-Z is lowercased. Repeated shingles count each
    time. A text with fewer than ``shingle_words`` words is one shingle. Null or blank text gives 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_compute_fingerprint(value, shingle_words) for value in encoded],
            pa.int64(),
        )

    return sliced_arrow_udf(compute_fingerprints, "long")(text_or_empty(text))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of each input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and the component id is the
    smallest id in the connected component. Null and blank texts have fingerprint 0, which is matched
    like any other. Duplicate rows are preserved. The component id is null only if all its ids are
    null. Empty input gives empty output. The texts are read once and never shuffled.
    """
    fingerprints = _members(docs, shingle_words, id_column, text_column)
    components = materialize(_find_components(fingerprints, max_distance))
    with_representatives = null_safe_join(
        components.drop("key"), _select_representatives(components), ["root"]
    )
    return null_safe_join(fingerprints, with_representatives, ["fingerprint"]).select(
        col("key.id").alias(id_column),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the full row with the smallest id in each ``find_near_duplicate_groups`` group.

    Ties on id are broken by a hash of the text, then of the whole row. Only tied rows are ranked,
    separately from the join, so Spark can split partitions skewed by a heavily duplicated row.
    """
    fingerprints = _members(docs, shingle_words, id_column, text_column)
    representatives = _select_representatives(
        _find_components(fingerprints, max_distance)
    ).selectExpr("leader AS key")
    key_counts = materialize(
        null_safe_join(fingerprints, representatives, ["key"], "left_semi")
        .groupBy("key")
        .count()
    )
    keyed_docs = pack_rows(docs, key=_document_key(id_column, text_column))
    unique_docs = null_safe_join(
        keyed_docs, key_counts.filter("count = 1"), ["key"], "left_semi"
    )
    duplicate_docs = null_safe_join(
        keyed_docs, materialize(key_counts.filter("count > 1")), ["key"], "left_semi"
    )
    return unpack_rows(
        unique_docs.union(
            first_row_per_group(
                duplicate_docs, ["key"], ["xxhash64(CAST(row AS STRING))"]
            )
        )
    )


def _document_key(id_column: str, text_column: str) -> Column:
    """Build a composite key to distinguish documents sharing an id. It sorts by id, nulls last."""
    return struct(
        isnull(id_column).alias("unnamed"),
        col(id_column).alias("id"),
        xxhash64(text_column).alias("text"),
    )


def _members(
    docs: DataFrame, shingle_words: int, id_column: str, text_column: str
) -> DataFrame:
    fingerprint = simhash(text_column, shingle_words).alias("fingerprint")
    return materialize(
        docs.select(_document_key(id_column, text_column).alias("key"), fingerprint)
    )


def _find_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ``key`` and its component's ``root``."""
    edges = find_spanning_edges(fingerprints.select("fingerprint"), max_distance)
    components = connected_components(edges).toDF("fingerprint", "root")
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min("key").alias("key")
    )
    with_roots = distinct_fingerprints.join(components, "fingerprint", "left")
    return with_roots.withColumn("root", coalesce("root", "fingerprint"))


def _select_representatives(components: DataFrame) -> DataFrame:
    return components.groupBy("root").agg(F.min("key").alias("leader"))


@runs_in_tasks
def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )
