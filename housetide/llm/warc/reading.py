"""Read compressed or uncompressed WARC files as one row per record."""

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from housetide.llm.arrays import slices
from housetide.session import runs_in_tasks

_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "content_type": pa.string(),
        "stated_digest": pa.string(),
        "http_head": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)
_HEADER_TERMINATOR = b"\r\n\r\n"
_LINE_ENDINGS_PATTERN = re.compile(rb"[\r\n]*")
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")

Fields = list[tuple[str, str]]


def read_warc(spark: SparkSession, location: str) -> DataFrame:
    """Read the ``.warc.gz`` and ``.warc`` files at ``location``, streaming each file in one task.

    An HTTP record's block is split into ``http_head`` and ``payload``. Any other block is stored
    whole in ``payload``, and named fields are also parsed into ``fields`` with lowercase keys.
    ``payload_digest`` is the computed base32 SHA-1 of the payload, and ``stated_digest`` is the
    value declared in the header. Missing headers are null, and empty files produce no rows. A
    truncated or non-WARC file fails the job to prevent silent data loss.
    """
    compressed = _pieces(spark, location, "*.warc.gz", _HEADER_TERMINATOR)
    # Spark splits uncompressed files at arbitrary offsets, so shuffle to reassemble them. Read by
    # line, since adjacent splits might disagree on the delimiter position in a run of blank lines.
    uncompressed = _pieces(spark, location, "*.warc", b"\n").repartition("file")
    reassembled = uncompressed.sortWithinPartitions("file", "first_byte", "position")
    return _parse_records(compressed, _HEADER_TERMINATOR).union(
        _parse_records(reassembled, b"\n")
    )


def _pieces(
    spark: SparkSession, location: str, glob_pattern: str, separator: bytes
) -> DataFrame:
    return spark.read.text(
        location, lineSep=separator.decode(), pathGlobFilter=glob_pattern
    ).selectExpr(
        "CAST(value AS BINARY) AS piece",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS first_byte",
        "monotonically_increasing_id() AS position",
    )


def _parse_records(pieces: DataFrame, separator: bytes) -> DataFrame:
    parse = partial(_parse_batches, separator)
    return pieces.select("piece", "file").mapInArrow(
        parse, from_arrow_schema(_RECORD_SCHEMA)
    )


@runs_in_tasks
def _parse_batches(
    separator: bytes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    framer = _RecordFramer("")
    for file, chunk in _iter_file_chunks(batches):
        if file != framer.file:
            framer.close()
            framer = _RecordFramer(file)
        data = separator.join([*chunk.to_pylist(), b""])
        records = [_build_record(*frame) for frame in framer.feed(data)]
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
    framer.close()


def _iter_file_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Array]]:
    """Yield size-limited chunks of consecutive pieces, each from a single file."""
    for batch in batches:
        file_runs, start = pc.run_end_encode(batch["file"]), 0
        for file, end in zip(
            file_runs.values.to_pylist(), file_runs.run_ends.to_pylist()
        ):
            yield from ((file, chunk) for chunk in slices(batch["piece"][start:end]))
            start = end


class _RecordFramer:
    """Splits a file's byte stream into records by Content-Length, regardless of block content."""

    def __init__(self, file: str):
        self.file = file
        self._buffer = bytearray()

    def feed(self, data: bytes) -> Iterator[tuple[Fields, bytes]]:
        """Buffer ``data`` and yield the headers and block of each complete record."""
        buffer = self._buffer
        buffer += data
        while True:
            del buffer[: _LINE_ENDINGS_PATTERN.match(buffer).end()]
            if (header_end := buffer.find(_HEADER_TERMINATOR)) < 0:
                return
            headers = _parse_header_fields(buffer[:header_end])
            content_length = dict(headers).get("content-length", "")
            if not buffer.startswith(b"WARC/") or not content_length.isdecimal():
                raise ValueError(
                    f"{self.file} holds something that is not a WARC record"
                )
            start = header_end + len(_HEADER_TERMINATOR)
            end = start + int(content_length)
            if len(buffer) < end + len(_HEADER_TERMINATOR):
                return
            yield headers, bytes(buffer[start:end])
            del buffer[:end]

    def close(self) -> None:
        if self._buffer:
            raise ValueError(f"{self.file} ends within a record")


def _build_record(headers: Fields, block: bytes) -> dict:
    header_map = dict(headers)
    content_type = header_map.get("content-type")
    media_type = (content_type or "").partition(";")[0].strip().lower()
    http_head, payload = None, block
    if media_type == "application/http":
        head, terminator, payload = block.partition(_HEADER_TERMINATOR)
        http_head = (head + terminator).decode(errors="replace")
    return {
        "record_id": header_map.get("warc-record-id"),
        "record_type": header_map.get("warc-type"),
        "concurrent_to": [
            value for name, value in headers if name == "warc-concurrent-to"
        ],
        "refers_to": header_map.get("warc-refers-to"),
        "url": header_map.get("warc-target-uri"),
        "date": header_map.get("warc-date"),
        "content_type": content_type,
        "stated_digest": header_map.get("warc-payload-digest"),
        "http_head": http_head,
        "fields": (
            _merge_repeated_fields(_parse_header_fields(block))
            if media_type == "application/warc-fields"
            else None
        ),
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
    }


def _parse_header_fields(data: bytes) -> Fields:
    lines = _HEADER_FOLD_PATTERN.sub(" ", data.decode(errors="replace")).split("\r\n")
    parts = (line.partition(":") for line in lines)
    return [(name.lower(), value.strip(" \t")) for name, colon, value in parts if colon]


def _merge_repeated_fields(fields: Fields) -> dict[str, str]:
    """Return one value per field name, joining repeated fields with commas as in HTTP."""
    values_by_name = {}
    for name, value in fields:
        values_by_name.setdefault(name, []).append(value)
    return {name: ", ".join(values) for name, values in values_by_name.items()}
