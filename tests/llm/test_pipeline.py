"""Test the corpus pipeline on synthetic documents, passing each stage's output to the next."""

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from housetide.llm import corpus
from housetide.sources.scratch import materialize
from tests.llm import plain
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    documents,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)

CLEAN_ROWS = [(100 + n, prose(100 + n), "en", "abc"[n % 3], 0) for n in range(90)]
LOW_QUALITY_ROWS = [
    (200 + n, prose(200 + n).replace(" ", "!! "), "en", "a", 0) for n in range(30)
]
DUPLICATE_ROW = (300, CLEAN_ROWS[0][1].replace(" ", "\n"), "en", "a", 0)
PII_ROW = (301, prose(301) + " someone@example.org", "en", "a", 0)
ROWS = [*CLEAN_ROWS, *LOW_QUALITY_ROWS, DUPLICATE_ROW, PII_ROW]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    documents(spark, ROWS).write.parquet(f"{path}/documents.parquet")
    labels = [
        (row[0], int(row in CLEAN_ROWS))
        for row in CLEAN_ROWS[:60] + LOW_QUALITY_ROWS[:20]
    ] + [(4, 1), (5, 1)]
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_tokenized_output_reflects_all_stages(spark, folder):
    actual = corpus_pipeline.run(spark, folder).collect()
    decoded = corpus.load_tokenizer().decoder.decode(
        pa.array(row.token_ids for row in actual)
    )
    texts = {row.doc_id: text for row, text in zip(actual, decoded.to_pylist())}
    redacted_text = prose(301) + " <EMAIL>"
    assert texts.items() <= {*(row[:2] for row in CLEAN_ROWS), (301, redacted_text)}
    assert {row.n_chars for row in actual if row.doc_id == 301} == {len(redacted_text)}
    assert all(row.n_tokens == len(row.token_ids) for row in actual)

    source_sizes = {"a": 30 * 60 + 61, "b": 30 * 60, "c": 30 * 60}
    targets = plain.capped_targets(source_sizes, {"a": 3, "b": 1, "c": 2}, 1.5, 2)
    sampled_words = Counter(
        row.source for row in actual for _ in plain.words(texts[row.doc_id])
    )
    assert dict(sampled_words) == pytest.approx(targets, abs=62)
    assert texts.keys() >= {row[0] for row in CLEAN_ROWS if row[3] != "b"}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_extra_columns(spark, folder, name, stage):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).selectExpr(
        "*", "1 size", "2 taken"
    )
    result_df = materialize(stage(spark, docs_df, folder))
    actual = result_df.collect()
    assert preserves_conflicting_columns(actual) and {
        (row.size, row.taken) for row in actual
    } == {(1, 2)}
    assert result_df.dtypes == docs_df.dtypes or name == "bpe_encoding"

    counts = Counter(row.doc_id for row in actual)
    input_counts = Counter(row[0] for row in EDGE_CASE_ROWS)
    if name == "simhash_near_dedup":
        assert counts == input_counts - Counter([2, 3, 4])
    elif name == "source_mixing":
        assert (counts[1], counts[2], counts[3], counts[4], counts[None]) == (
            0,
            0,
            0,
            6,
            4,
        )
    else:
        assert counts == input_counts


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    assert materialize(stage(spark, documents(spark, []), folder)).isEmpty()
