"""Write HTTP captures as compressed WARC files with deduplicated payloads."""

import zlib
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    expr,
    lit,
    lpad,
    map_entries,
    md5,
    octet_length,
    replace,
    struct,
    substring,
    timestamp_add,
    to_json,
    transform,
    translate,
    unix_seconds,
    when,
)

from housetide.llm.arrays import sliced_arrow_udf
from housetide.operators.joins import null_safe_join
from housetide.session import runs_in_tasks
from housetide.sources.scratch import materialize
from housetide.sources.storage import Storage

# The WARC 1.1 profile URI for revisits with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CRLF = "\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
# Spark's base32 alphabet, followed by the RFC 4648 alphabet.
_BASE32_ALPHABETS = (
    "0123456789ABCDEFGHIJKLMNOPQRSTUV",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
)


def write_warc(
    captures: DataFrame, location: str, min_revisit_bytes: int = 0, gzip_level: int = 3
) -> None:
    """Write captures to a new directory as ``.warc.gz`` files, with one gzip member per record.

    Required columns are ``capture_id``, ``url``, ``date``, ``response_head`` and ``request`` (HTTP
    heads including the trailing blank line), ``payload`` and ``metadata`` (a map of strings). Each
    row produces a response record, plus concurrent request and metadata records when those columns
    are not null. Nulls default to an empty payload, ``about:blank`` for the URL, the epoch for the
    date and a bare 200 for the response head. Empty input produces one empty file.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the capture with the largest id
    keeps the payload, and the others become revisit records that refer to it. Null ids sort lowest,
    and ties are broken by row hash. Rows that match in every required column are treated as the
    same capture, and each is written with the same record ids.
    """
    prepared = _prepare_captures(captures)
    joined = prepared.join(
        _find_revisits(prepared, min_revisit_bytes), "identity", "left"
    )
    records = joined.select(explode(array_compact(_build_records())).alias("record"))

    def compress(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compress_unterminated_member(record, gzip_level)
                for record in batch.to_pylist()
            ],
            pa.binary(),
        )

    # The text sink writes bytes unchanged and commits a file only when its task succeeds.
    gzip_members = records.select(
        sliced_arrow_udf(compress, "binary")("record").cast("string")
    )
    gzip_members.write.text(location, compression="none", lineSep="\0")
    storage = Storage(captures.sparkSession, location)

    def rename(path: str) -> None:
        storage.move(path, path.removesuffix(".txt") + ".warc.gz")

    with ThreadPoolExecutor(16) as pool:
        list(
            pool.map(
                rename, [file.path for file in storage.glob(f"{location}/part-*.txt")]
            )
        )


@runs_in_tasks
def _compress_unterminated_member(record: bytes, level: int) -> bytes:
    """Gzip a record, omitting the final zero byte that the sink adds as its line separator.

    A gzip member ends with the most significant byte of its uncompressed size. If that byte is
    nonzero, an empty member is appended.
    """
    member = zlib.compress(record, level, _GZIP_WBITS)
    return (member + zlib.compress(b"", level, _GZIP_WBITS) if member[-1] else member)[
        :-1
    ]


def _prepare_captures(captures: DataFrame) -> DataFrame:
    """Fill nulls with defaults and add a payload hash (``sha1``) and a row hash (``identity``)."""
    url = coalesce("url", lit("about:blank"))
    for character in "\t\n\r ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    epoch_seconds = coalesce(unix_seconds(col("date").cast("timestamp")), lit(0))
    utc_timestamp = timestamp_add(
        "SECOND", epoch_seconds, expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    normalized = captures.select(
        "capture_id",
        url.alias("url"),
        concat(translate(utc_timestamp.cast("string"), " ", "T"), lit("Z")).alias(
            "date"
        ),
        coalesce("response_head", lit("HTTP/1.1 200 OK" + 2 * _CRLF)).alias(
            "response_head"
        ),
        col("request").cast("string").alias("request"),
        _format_field_lines(col("metadata").cast("map<string,string>")).alias(
            "metadata"
        ),
        coalesce(col("payload").cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("sha1", F.sha1("payload"))
    hash_input = struct(*(name for name in normalized.columns if name != "payload"))
    return normalized.withColumn("identity", md5(to_json(hash_input)))


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Map each ``identity`` with a duplicate payload to its ``original``. Shuffles no payloads."""
    capture = struct("capture_id", "identity", "url", "date").alias("capture")
    digests = materialize(
        captures.filter(F.length("payload") >= min_bytes).select("sha1", capture)
    )
    originals = (
        digests.groupBy("sha1")
        .agg(F.max("capture").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = null_safe_join(
        digests.select("sha1", "capture.identity"), originals, ["sha1"]
    )
    revisits = duplicates.filter("identity != original.identity").select(
        "identity", "original"
    )
    return materialize(revisits.distinct())


def _build_records() -> Column:
    """Build a capture's response (or revisit), request and metadata records; null if missing."""
    original = col("original")
    is_revisit = original.isNotNull()

    def serialize_record(
        index: int,
        record_type: Column,
        content_type: str,
        block: Column,
        extra_headers: Mapping,
    ) -> Column:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id(col("identity"), index),
            "WARC-Date": col("date"),
            "WARC-Target-URI": col("url"),
            **extra_headers,
            "Content-Type": lit(content_type),
            "Content-Length": octet_length(block).cast("string"),
        }
        lines = [concat(lit(f"{name}: "), value) for name, value in headers.items()]
        warc_header = concat_ws(_CRLF, lit("WARC/1.1"), *lines, lit(_CRLF))
        return concat(
            *(part.cast("binary") for part in (warc_header, block, lit(2 * _CRLF)))
        )

    http_head = col("response_head").cast("binary")
    response = serialize_record(
        0,
        when(is_revisit, "revisit").otherwise("response"),
        "application/http; msgtype=response",
        when(is_revisit, http_head).otherwise(concat(http_head, "payload")),
        {
            "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32(col("sha1"))),
            "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": _record_id(original.identity, 0),
            "WARC-Refers-To-Target-URI": original.url,
            "WARC-Refers-To-Date": original.date,
        },
    )
    concurrent_to = {"WARC-Concurrent-To": _record_id(col("identity"), 0)}
    return array(
        response,
        serialize_record(
            1,
            lit("request"),
            "application/http; msgtype=request",
            col("request"),
            concurrent_to,
        ),
        serialize_record(
            2,
            lit("metadata"),
            "application/warc-fields",
            col("metadata"),
            concurrent_to,
        ),
    )


def _record_id(row_hash: Column, index: int) -> Column:
    """Build a version 8 UUID from a capture's row hash, with the record index as its last digit."""
    prefixes = ("<urn:uuid:", "-", "-8", "-8", "-")
    lengths = (8, 4, 3, 3, 11)
    parts, start = [], 1
    for prefix, length in zip(prefixes, lengths):
        parts += [lit(prefix), substring(row_hash, start, length)]
        start += length
    return concat(*parts, lit(f"{index}>"))


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to base32, mapping every 10 hex digits to 8 base32 digits."""
    hex_chunks = (substring(sha1, start, 10) for start in range(1, 40, 10))
    digits = concat(*(lpad(conv(chunk, 16, 32), 8, "0") for chunk in hex_chunks))
    return translate(digits, *_BASE32_ALPHABETS)


def _format_field_lines(fields: Column) -> Column:
    """Format a map as ``name: value`` lines, replacing CR and LF with spaces and skipping nulls."""

    def format_line(field: Column) -> Column:
        text = concat(field.key, lit(": "), field.value)
        return concat(translate(text, _CRLF, "  "), lit(_CRLF))

    return array_join(transform(map_entries(fields), format_line), "")
