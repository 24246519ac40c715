import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from housetide.llm.corpus import read_table
from housetide.llm.hamming import close_pairs, find_spanning_edges
from housetide.llm.queries import near_duplicates
from housetide.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from tests.llm import plain
from tests.llm.documents import (
    LARGE_INPUT_CONF,
    EDGE_CASE_ROWS,
    documents,
    preserves_conflicting_columns,
    evaluate_per_text,
    prose,
    with_conflicting_columns,
)
from tests.support import executed_plan, settings, values


def generate_near_duplicate_hashes(count, seed):
    """Generate signed 64-bit hashes by flipping a few bits of previously generated ones."""
    rng = random.Random(seed)
    hashes = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(hashes) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        hashes.append(rng.choice(hashes) ^ flip_mask)
    return np.unique(np.array(hashes, np.uint64)).view(np.int64)


def expected_groups(rows):
    doc_hashes = [(row[0], plain.simhash(row[1])) for row in rows]
    components = plain.hamming_components((value for _, value in doc_hashes), 4)
    min_doc_ids = {}
    for doc_id, value in sorted(row for row in doc_hashes if row[0] is not None):
        min_doc_ids.setdefault(components[value], doc_id)
    return [
        (doc_id, value, min_doc_ids.get(components[value]))
        for doc_id, value in doc_hashes
    ]


def test_simhash_matches_reference_implementation(spark):
    texts = [
        None,
        "",
        " ",
        "One",
        "a B\tc",
        "a b c d",
        "a b c d e",
        "É\xa0x y z w",
        "a a " * 9,
    ]
    actual = evaluate_per_text(spark, texts, simhash("text"))
    assert [value % 2**64 for value in actual] == [
        plain.simhash(text) for text in texts
    ]


@pytest.mark.parametrize("distance", [0, 1, 4, 9])
def test_trie_join_returns_each_close_pair_within_a_trie_once(distance):
    shuffled = np.random.default_rng(0).permutation(
        generate_near_duplicate_hashes(700, seed=distance)
    )
    trie_ids = np.arange(len(shuffled)) % 2
    hashes = shuffled.tolist()
    pairs = [
        sorted(pair)
        for batch in close_pairs(trie_ids, shuffled, distance)
        for pair in zip(*batch)
    ]
    assert sorted(pairs) == [
        [i, j]
        for i, j in combinations(range(len(shuffled)), 2)
        if i % 2 == j % 2 and plain.hamming_distance(hashes[i], hashes[j]) <= distance
    ]


def test_splitting_oversized_subtries_preserves_connected_components(spark):
    hashes = generate_near_duplicate_hashes(600, seed=1).tolist()
    hashes_df = spark.createDataFrame([(value,) for value in hashes * 2], "bits long")
    components = {value: frozenset([value]) for value in hashes}
    for src, dst in find_spanning_edges(hashes_df, 4, max_leaves=32).collect():
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    assert components == plain.hamming_components(hashes, 4)


def test_edge_case_groups_match_brute_force(spark):
    actual = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    ).collect()
    unsigned_rows = [(doc_id, value % 2**64, group) for doc_id, value, group in actual]
    assert Counter(unsigned_rows) == Counter(expected_groups(EDGE_CASE_ROWS))


def test_deduplication_keeps_one_row_per_group_and_shuffles_text_once(spark):
    text = prose(7, 2000)
    duplicates = [
        (20, text + " end"),
        (None, text),
        *((21 + n, text.upper()) for n in range(30)),
    ]
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS + duplicates))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = drop_near_duplicates(docs_df)
        assert (
            "Exchange"
            not in executed_plan(deduplicated_df).partition("SortMergeJoin")[0]
        )
    actual = deduplicated_df.collect()
    expected_ids = [1, None, None, 4, 4, 5, 20, -(2**63), 2**63 - 1]
    assert Counter(row.doc_id for row in actual) == Counter(expected_ids)
    assert list(
        actual[0].asDict()
    ) == docs_df.columns and preserves_conflicting_columns(actual)


def test_deduplicates_hot_key_with_skew_join(spark):
    rows = [(doc_id, prose(doc_id)) for doc_id in range(20)]
    with settings(spark, LARGE_INPUT_CONF):
        deduplicated_df = drop_near_duplicates(
            documents(spark, rows + rows[:1] * 5_000)
        )
        assert "SortMergeJoin(skew=true)" in executed_plan(deduplicated_df)
        assert values(deduplicated_df, "doc_id", "text") == rows


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_sample_corpus_groups_match_brute_force(spark, sample_tables):
    rows = values(read_table(spark, str(sample_tables), "documents"), "doc_id", "text")
    expected = [
        (doc_id, f"{value:016x}", group)
        for doc_id, value, group in expected_groups(rows)
    ]
    assert values(near_duplicates(spark, str(sample_tables))) == expected
