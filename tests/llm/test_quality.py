import math

import numpy as np
import pyarrow as pa
import pytest

from housetide.llm.corpus import read_table
from housetide.llm.quality import HashedNgramFeatures, FtrlOptimizer, fit_quality_model
from housetide.llm.queries import quality_scores
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    documents,
    preserves_conflicting_columns,
    evaluate_per_text,
    prose,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def junk(seed):
    return prose(seed).replace(" ", "### ")


def vector(*texts, row=0):
    row_indices, buckets, weights = HashedNgramFeatures().of(pa.array(texts))
    return dict(zip(buckets[row_indices == row], weights[row_indices == row]))


@pytest.fixture(scope="module")
def training(spark):
    rows = [(100 + seed, (junk, prose)[seed % 2](seed)) for seed in range(80)]
    labels = [(100 + seed, seed % 2) for seed in range(80)]
    edge_case_labels = [(None, 1), (1, 0), (3, None), (4, 1), (4, 1), (5, 7), (999, 0)]
    docs_df = with_conflicting_columns(documents(spark, rows + EDGE_CASE_ROWS))
    return docs_df, spark.createDataFrame(labels + edge_case_labels, LABEL_SCHEMA)


def test_features_are_square_roots_of_unigram_and_bigram_frequencies():
    frequencies = sorted(value**2 for value in vector("a b, a").values())
    assert frequencies == pytest.approx([1 / 7] * 5 + [2 / 7])
    assert vector("") == vector(" \n") == {}


def test_features_are_independent_of_whitespace_and_other_texts_in_batch():
    assert vector("née  a\nb") == vector("x née", "née a b", "b", "", row=1)
    assert vector("a b") != vector("b a") != vector("B a")


def test_repeated_words_share_one_hash_bucket():
    assert len(vector("ha ha ha").keys() & vector("no no").keys()) == 1


def test_ftrl_updates_match_published_formulas():
    optimizer = FtrlOptimizer(alpha=0.5, beta=1.0, l1=0.1, l2=0.2, epochs=1)
    indices = np.array([0, 1])
    features = np.array([1.0, 0.1])
    step1_weight = (0.5 - 0.1) / ((1 + 0.5) / 0.5 + 0.2)
    assert list(optimizer.fit([(indices, features, 1)], 3)) == pytest.approx(
        [step1_weight, 0, 0]
    )

    gradient = 1 / (1 + math.exp(-step1_weight)) - 1
    sqrt_n = math.hypot(0.5, gradient)
    z = -0.5 + gradient - (sqrt_n - 0.5) / 0.5 * step1_weight
    step2_weight = (-z - 0.1) / ((1 + sqrt_n) / 0.5 + 0.2)
    assert optimizer.fit([(indices, features, 1)] * 2, 3)[0] == pytest.approx(
        step2_weight
    )


def test_classifies_unseen_texts_and_scores_edge_cases(spark, training):
    model = fit_quality_model(*training)
    # The edge-case labels add one empty text and one new text; the rest are ignored or duplicates.
    assert model.example_count == 80 + 2
    good, bad, null, empty = evaluate_per_text(
        spark, [prose(500), junk(501), None, ""], model.score("text")
    )
    assert good > 0.9 and bad < 0.1 and 0 < null == empty < 1

    accepted_rows = model.accepted(training[0], 0.7).collect()
    assert {row.doc_id for row in accepted_rows} & set(range(100, 180)) == set(
        range(101, 180, 2)
    )
    assert [row.doc_id for row in accepted_rows].count(4) == 3
    assert preserves_conflicting_columns(accepted_rows)


def test_training_sample_is_bounded_and_independent_of_partitioning(training):
    docs_df, labels_df = training
    model = fit_quality_model(docs_df, labels_df, max_examples=20)
    retrained = fit_quality_model(
        docs_df.repartition(7), labels_df.repartition(2), max_examples=20
    )
    assert 20 <= model.example_count <= 21
    assert np.array_equal(model.weights, retrained.weights)


def test_empty_training_set_gives_neutral_score_and_accepts_all_rows(spark, training):
    model = fit_quality_model(documents(spark, []), training[1])
    assert evaluate_per_text(spark, ["any text"], model.score("text")) == [0.5]
    assert model.accepted(documents(spark, EDGE_CASE_ROWS), 0.7).count() == len(
        EDGE_CASE_ROWS
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_tables, tmp_path):
    labels_df = read_table(spark, str(sample_tables), "labels")
    scored_rows = (
        quality_scores(spark, str(sample_tables)).join(labels_df, "doc_id").collect()
    )
    for label in (0, 1):
        predicted = [
            row.predicted
            for row in scored_rows
            if row.held_out and row.quality == label
        ]
        assert predicted.count(label) >= 0.9 * len(predicted) > 0

    (tmp_path / "documents.parquet").symlink_to(sample_tables / "documents.parquet")
    flipped_labels = [(row.doc_id, row.quality ^ row.held_out) for row in scored_rows]
    spark.createDataFrame(flipped_labels, LABEL_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rerun_scores = {
        row.doc_id: row.score for row in quality_scores(spark, str(tmp_path)).collect()
    }
    assert all(rerun_scores[row.doc_id] == row.score for row in scored_rows)
