import random

import pytest

from housetide.llm.corpus import read_table
from housetide.llm.language import SuffixAutomaton, fit_language_model, phrase_counts
from housetide.llm.queries import document_languages
from tests.llm import plain
from tests.llm.documents import (
    LONG_TEXT,
    documents,
    evaluate_per_text,
    prose,
    with_conflicting_columns,
)

ALPHABETS = {"one": "aeinorst", "two": "aeiklmpu", "three": "αβγδεζηθ"}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (seed, prose(seed, letters=letters), language)
        for language, letters in ALPHABETS.items()
        for seed in range(1, 20)
    ]
    rows += [
        (None, None, "one"),
        (1, "abc", None),
        (2, "123", "digits"),
        *[(3, "a", "tiny")] * 2,
    ]
    return with_conflicting_columns(documents(spark, rows))


@pytest.mark.parametrize("count", [1, 30, 300])
def test_phrase_counts_match_reference_across_batch_sizes(count):
    rng = random.Random(count)
    exemplars = [bytes(rng.choices(b"abc", k=length)) for length in (0, 1, 7, 400)]
    exemplars += [b"a" * 50, b"ab" * 30]
    texts = [bytes(rng.choices(b"aaabbcd", k=rng.randrange(120))) for _ in range(count)]
    texts += [b"", exemplars[3], b"a" * 500]
    counts = phrase_counts(
        texts, [SuffixAutomaton.of(exemplar) for exemplar in exemplars]
    )
    expected = [
        [plain.count_phrases(text, exemplar) for exemplar in exemplars]
        for text in texts
    ]
    assert counts.tolist() == expected


def test_identifies_unseen_and_edge_case_texts(spark, labelled):
    model = fit_language_model(labelled)
    assert list(model.automata) == ["one", "three", "tiny", "two"]
    texts = [prose(99, 8, letters).upper() for letters in ALPHABETS.values()]
    actual = evaluate_per_text(
        spark, [*texts, LONG_TEXT, None, "", "12 😀 ?", "語"], model.identify("text")
    )
    assert [row.language for row in actual[:4]] == [*ALPHABETS, "one"]
    assert all(row.score > 0.99 for row in actual[:4])
    assert actual[4:7] == [("und", 0)] * 3
    assert actual[7].language in model.automata and 0 < actual[7].score <= 1


def test_tie_returns_first_language_alphabetically_with_half_probability(spark):
    model = fit_language_model(
        documents(spark, [(1, "same text", "b"), (2, "same text", "a")])
    )
    assert evaluate_per_text(spark, ["text"], model.identify("text")) == [("a", 0.5)]


def test_enforces_exemplar_size_and_language_count_limits(labelled):
    model = fit_language_model(labelled, exemplar_bytes=300, sample_texts=8)
    assert max(automaton.exemplar_bytes for automaton in model.automata.values()) == 300
    with pytest.raises(ValueError, match="more than 3"):
        fit_language_model(labelled, max_languages=3)


def test_empty_training_set_predicts_undetermined(spark):
    prediction_col = fit_language_model(documents(spark, [])).identify("text")
    assert evaluate_per_text(spark, ["text"], prediction_col) == [("und", 0)]
    assert evaluate_per_text(spark, [], prediction_col) == []


def test_held_out_accuracy_on_sample_corpus(spark, sample_tables):
    docs_df = read_table(spark, str(sample_tables), "documents")
    actual = (
        document_languages(spark, str(sample_tables)).join(docs_df, "doc_id").collect()
    )
    is_correct = [row.lang == row.lang_pred for row in actual if row.held_out]
    assert len(actual) == docs_df.count()
    assert sum(is_correct) >= 0.98 * len(is_correct) > 100
