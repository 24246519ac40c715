"""All captures and archives in these tests are synthetic."""

import base64
import gzip
import hashlib
import random
import zlib
from datetime import datetime, timezone

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PythonException

from housetide.llm.warc.assembly import assemble_captures, with_originals
from housetide.llm.warc.reading import read_warc
from housetide.llm.warc.writing import write_warc
from tests.llm.documents import LARGE_INPUT_CONF, with_conflicting_columns
from tests.support import executed_plan, settings, values

CAPTURE_SCHEMA = (
    "capture_id long, url string, date timestamp, response_head string, request string, "
    "payload binary, metadata map<string,string>"
)
RECORD_SCHEMA = "record_id string, record_type string, concurrent_to array<string>"
HTTP_REQUEST = "GET / HTTP/1.1\r\nHost: example.org\r\n\r\n"
CAPTURE_TIME = datetime(2024, 7, 1, 12, 0, 0, 500, timezone.utc)


def capture(capture_id, payload, url="http://example.org/"):
    return (
        capture_id,
        url,
        CAPTURE_TIME,
        None,
        HTTP_REQUEST,
        payload,
        {"Number": str(capture_id)},
    )


def round_trip_warc(spark, output_dir, rows, **options):
    captures_df = with_conflicting_columns(
        spark.createDataFrame(rows, CAPTURE_SCHEMA).coalesce(3)
    )
    write_warc(captures_df, f"{output_dir}/archives", **options)
    return read_warc(spark, f"{output_dir}/archives")


def record(block, *headers):
    lines = ["WARC/1.0", *headers, f"content-length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(data)
        assert decompressor.eof
        data = decompressor.unused_data


def test_payloads_round_trip_with_one_gzip_member_per_record(spark, tmp_path):
    rng = random.Random(0)
    payloads = {
        bytes(rng.choices(b"\r\n\r\n\0\xffa", k=size % 17)) for size in range(300)
    }
    payloads |= {record(b"inner", "WARC-Type: response"), bytes(17 << 20)}
    records_df = round_trip_warc(
        spark, tmp_path, [capture(*row) for row in enumerate(payloads)]
    )
    responses = records_df.filter("record_type = 'response'").collect()
    assert sorted(bytes(row.payload) for row in responses) == sorted(payloads)
    for row in responses:
        digest = base64.b32encode(hashlib.sha1(row.payload).digest()).decode()
        assert (row.payload_digest, row.stated_digest) == (digest, f"sha1:{digest}")
        assert (row.payload_bytes, row.date) == (
            len(row.payload),
            "2024-07-01T12:00:00Z",
        )

    files = tmp_path.glob("archives/*.warc.gz")
    members = [
        member for file in files for member in gzip_members(file.read_bytes()) if member
    ]
    assert len(members) == 3 * len(payloads)
    assert all(
        m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in members
    )


def test_duplicate_payloads_meeting_size_threshold_become_revisits_of_max_id(
    spark, tmp_path
):
    rows = [capture(capture_id, b"large") for capture_id in (3, 9, None, 5)]
    rows += [capture(1, b"tiny"), capture(2, b"tiny"), capture(4, b"other")]
    records_df = round_trip_warc(spark, tmp_path, rows, min_revisit_bytes=5)
    result_df = with_originals(assemble_captures(records_df)).selectExpr(
        "metadata[0].fields.number",
        "response.record_type",
        "response.payload_bytes",
        "original.metadata[0].fields.number AS refers_to",
        "requests[0].http_head AS request",
    )
    assert sorted(map(tuple, result_df.collect())) == [
        ("1", "response", 4, None, HTTP_REQUEST),
        ("2", "response", 4, None, HTTP_REQUEST),
        ("3", "revisit", 0, "9", HTTP_REQUEST),
        ("4", "response", 5, None, HTTP_REQUEST),
        ("5", "revisit", 0, "9", HTTP_REQUEST),
        ("9", "response", 5, None, HTTP_REQUEST),
        ("None", "revisit", 0, "9", HTTP_REQUEST),
    ]


def test_nulls_duplicates_and_line_breaks_do_not_corrupt_records(spark, tmp_path):
    url = "http://a/ b\r\nWARC-Type: x"
    fields = {"a": "b\r\n\r\nc: d", "e": None}
    rows = [(None,) * 7, (None,) * 7, (1, url, None, None, None, b"x", fields)]
    actual = (
        assemble_captures(round_trip_warc(spark, tmp_path, rows))
        .orderBy("response.url")
        .collect()
    )
    assert [row.response.url for row in actual] == [
        "about:blank",
        "about:blank",
        "http://a/%20b%0D%0AWARC-Type:%20x",
    ]
    assert [[m.fields for m in row.metadata] for row in actual] == [
        [],
        [],
        [{"a": "b    c: d"}],
    ]
    assert all(
        row.response.date == "1970-01-01T00:00:00Z" and not row.requests
        for row in actual
    )


def test_empty_input_returns_no_rows_and_existing_output_path_raises(spark, tmp_path):
    assert with_originals(
        assemble_captures(round_trip_warc(spark, tmp_path, []))
    ).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        round_trip_warc(spark, tmp_path, [])


def test_reads_third_party_archives(spark, tmp_path):
    headers = (
        "WARC-Concurrent-To: <a>",
        "warc-concurrent-to:<b>",
        "WARC-Type:\r\n\tmetadata",
    )
    metadata = record(
        b"via: x\r\nVia: y\r\n", *headers, "Content-Type: application/warc-fields"
    )
    (tmp_path / "one.warc.gz").write_bytes(gzip.compress(metadata + record(b"")))
    (tmp_path / "notes.txt").write_text("not an archive")
    metadata_row, empty_row = read_warc(spark, str(tmp_path)).collect()
    assert (metadata_row.record_type, metadata_row.concurrent_to) == (
        "metadata",
        ["<a>", "<b>"],
    )
    assert metadata_row.fields == {"via": "x, y"}
    assert (empty_row.record_id, empty_row.payload_bytes) == (None, 0)


def test_reads_all_uncompressed_records_regardless_of_input_splits(spark, tmp_path):
    rng = random.Random(1)
    blocks = [bytes(rng.choices(b"\r\n\r\n\0\xffa", k=size)) for size in range(300)]
    (tmp_path / "one.warc").write_bytes(b"".join(map(record, blocks[:100])))
    (tmp_path / "two.warc").write_bytes(b"".join(map(record, blocks[100:200])))
    (tmp_path / "three.warc.gz").write_bytes(
        gzip.compress(b"".join(map(record, blocks[200:])))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "997"}):
        actual = read_warc(spark, str(tmp_path)).collect()
    assert sorted(bytes(row.payload) for row in actual) == sorted(blocks)


@pytest.mark.parametrize(
    "damaged",
    [
        gzip.compress(record(b"x" * 99)[:-20]),
        gzip.compress(b"some text"),
        gzip.compress(record(bytes(range(256))))[:-30],
    ],
    ids=["short block", "no archive", "short file"],
)
def test_corrupt_archive_fails_the_job(spark, tmp_path, damaged):
    (tmp_path / "damaged.warc.gz").write_bytes(damaged)
    with pytest.raises((PythonException, Py4JJavaError), match="damaged.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()


def test_resolves_links_in_both_directions_and_keeps_orphan_records(spark):
    rows = [
        ("a", "response", []),
        ("a-request", "request", ["a"]),
        ("a-note 1", "metadata", ["a-request"]),
        *[("a-note 2", "metadata", ["b", None, "a"])] * 2,
        *[("b", "revisit", ["b-request", "b-note"])] * 2,
        ("b-request", "request", None),
        ("b-note", "metadata", []),
        ("c", "resource", None),
        ("lost-request", "request", ["lost"]),
        ("lost-note", "metadata", ["lost"]),
        ("stray", "metadata", []),
        (None, "request", ["c"]),
        ("info", "warcinfo", []),
        ("untyped", None, ["a"]),
    ]
    records_df = with_conflicting_columns(spark.createDataFrame(rows, RECORD_SCHEMA))
    result_df = assemble_captures(records_df).selectExpr(
        "capture_id",
        *(
            f"{column}.record_id AS {column}"
            for column in ("response", "requests", "metadata")
        ),
    )
    assert values(result_df) == [
        ("a", "a", ["a-request"], ["a-note 1", "a-note 2"]),
        *[("b", "b", ["b-request"], ["b-note"])] * 2,
        ("c", "c", [None], []),
        ("lost", None, ["lost-request"], ["lost-note"]),
        ("stray", None, [], ["stray"]),
    ]


def test_heavily_duplicated_capture_uses_skew_joins_without_row_explosion(spark):
    rows = [
        ("a", "response", []),
        ("a-request", "request", ["a"]),
        ("a-note", "metadata", ["a"]),
    ]
    records_df = spark.createDataFrame(rows * 20_000, RECORD_SCHEMA)
    with settings(spark, LARGE_INPUT_CONF):
        captures_df = assemble_captures(records_df)
        assert executed_plan(captures_df).count("SortMergeJoin(skew=true)") >= 3
        result_df = captures_df.selectExpr(
            "requests.record_id AS asked", "metadata.record_id AS noted"
        )
        assert values(result_df) == [(["a-request"], ["a-note"])] * 20_000
