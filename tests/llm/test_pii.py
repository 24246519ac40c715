"""All addresses and numbers in these tests are synthetic or published test values."""

import hashlib
import random

import pytest
from pyspark.sql.functions import lit, regexp_count

from housetide.llm.corpus import read_table
from housetide.llm.pii import BASE_RECOGNIZERS, find_spans, redact
from housetide.llm.queries import personal_data
from tests.llm import plain
from tests.llm.documents import EDGE_CASE_ROWS, evaluate_per_text
from tests.support import executed_plan, values

BASE_KINDS = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
CARD_NUMBER = "4111 1111 1111 1111"


@pytest.fixture(scope="module")
def spans(spark):
    return find_spans("text")


def test_base_spans_match_reference_patterns(spark, spans):
    parts = [CARD_NUMBER, "4012888888881881", "a@b.cd", "1.2.3.4", "+1 (555) 555-0100"]
    parts += ["255", "256", "007", *"@.+-_ ()\n9xé😀", " order "]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0" * 30 + "1.2.3.4",
        *(row[1] for row in EDGE_CASE_ROWS),
    ]
    actual = evaluate_per_text(spark, texts, spans)
    for text, text_spans in zip(texts, actual):
        base_spans = sorted(span[:3] for span in text_spans if span.kind in BASE_KINDS)
        assert base_spans == sorted(plain.find_base_pii_spans(text)), text
        for _, start, end, _, byte_start, byte_end in text_spans:
            assert text.encode()[byte_start:byte_end].decode() == text[start:end]
    assert {span.kind for row in actual for span in row} >= set(BASE_KINDS)


def test_additional_recognizers_validate_checksums_and_context(spark, spans):
    expected = {
        "GB82 WEST 1234 5698 7654 32 BIC": "<IBAN> BIC",
        "é DE89370400440532013000.": "é <IBAN>.",
        "DE88370400440532013000": None,
        "SSN: 219-09-9999": "SSN: <SSN>",
        "part 219-09-9999": None,
        "SSN: 666-09-9999": None,
        "routing 123456780": "routing <ROUTING_NUMBER>",
        "routing 123456781": None,
        "routing" + " " * 40 + "123456780": None,
        "4111111111111111 4012888888881881": "<ADJACENT_CARD> <ADJACENT_CARD>",
        "(555) 555-0100": "<NATIONAL_PHONE>",
        "invoice (555) 555-0100": None,
        "+1 (555) 555-0100 10.0.0.100": "<NATIONAL_PHONE> <IP>",
    }
    actual = evaluate_per_text(spark, expected, redact("text", spans))
    assert actual == [redacted or text for text, redacted in expected.items()]


def test_context_adjusts_scores_without_dropping_base_spans(spark, spans):
    actual = evaluate_per_text(
        spark,
        [f"Visa {CARD_NUMBER}", CARD_NUMBER, f"{CARD_NUMBER} is the order"],
        spans,
    )
    assert [[span.score for span in row] for row in actual] == [[1.0], [0.7], [0.5]]


def test_redacts_overlapping_spans_and_preserves_other_text(spark, spans):
    texts = [
        None,
        "",
        "plain",
        "😀 a@1.2.3.4, ü b@c.de",
        f"a@b.c{CARD_NUMBER}!",
        "a@b.c_d@e.f",
    ]
    expected = [
        None,
        "",
        "plain",
        "😀 <EMAIL>, ü <EMAIL>",
        "<EMAIL>!",
        "<EMAIL><EMAIL>",
    ]
    assert evaluate_per_text(spark, texts, redact("text", spans)) == expected
    assert evaluate_per_text(spark, [], redact("text", spans)) == []


def test_pathological_inputs_do_not_hang_or_overflow(spark, spans):
    texts = [
        "x" * 300_000 + " a@b.cd",
        "1 " * 150_000,
        "7" * 300_000,
        "a@b" + ".c" * 100_000,
    ]
    texts.append("é a@b.cd " * 30_000)
    counts = evaluate_per_text(
        spark, texts, regexp_count(redact("text", spans), lit("<EMAIL>"))
    )
    assert counts == [1, 0, 0, 1, 30_000]


def test_detects_sample_corpus_pii_without_shuffles_or_python_udfs(
    spark, sample_tables
):
    result_df = personal_data(spark, str(sample_tables))
    plan = executed_plan(result_df)
    assert "Python" not in plan and "Exchange" not in plan
    texts = dict(
        values(read_table(spark, str(sample_tables), "documents"), "doc_id", "text")
    )
    rows = result_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = plain.find_base_pii_spans(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in expected)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in expected) for kind in BASE_KINDS
        )
