import random
from os.path import commonprefix

from pyspark.sql.functions import col, lit

from housetide.llm.fingerprints import (
    BASES,
    MODULI,
    compare_texts,
    fingerprint,
    probe_spans,
)
from tests.llm.documents import LONG_TEXT, EDGE_CASE_ROWS, evaluate_per_text

PROBE_SCHEMA = "probes array<struct<left_start long, right_start long, length long>>"


def reference_fingerprint(text):
    hashes = [0, 0]
    for character in reversed(text):
        hashes = [
            (acc * base + ord(character)) % m
            for acc, base, m in zip(hashes, BASES, MODULI)
        ]
    return f"{len(text)}:{hashes[0]:08x}{hashes[1]:08x}"


def test_fingerprint_matches_reference_polynomial_hash(spark):
    texts = [
        *(row[1] for row in EDGE_CASE_ROWS),
        "\x00",
        "\x00\x00",
        "\U0010ffff" * 5000,
    ]
    actual = evaluate_per_text(spark, texts, fingerprint("text"))
    assert actual == [reference_fingerprint(text or "") for text in texts]
    assert len(set(actual)) == len({text or "" for text in texts})
    assert evaluate_per_text(spark, [], fingerprint("text")) == []


def test_similarity_is_fraction_covered_by_common_prefix_and_suffix(spark):
    size = len(LONG_TEXT)
    expected = {
        ("abcdefgh", "abcdefXY"): (6, 0, 0.75),
        ("ab😀cd", "ab😁cd"): (2, 2, 0.8),
        ("aa", "aaaa"): (2, 0, 0.5),
        ("xabc", "abc"): (0, 3, 0.75),
        ("abc", None): (0, 0, 0.0),
        (None, ""): (0, 0, 1.0),
        (LONG_TEXT, LONG_TEXT[:-2] + "#" + LONG_TEXT[-1]): (
            size - 2,
            1,
            (size - 1) / size,
        ),
    }
    df = spark.createDataFrame(list(expected), "one string, other string")
    for left, right, (baseline, actual) in df.select(
        "*", compare_texts("one", "other")
    ).collect():
        assert actual[1:] == expected[left, right]
        assert (baseline.likeness, actual.fingerprint) == (
            1.0,
            reference_fingerprint(right or ""),
        )


def test_probe_spans_matches_substring_comparison(spark):
    rng = random.Random(0)
    left, right = ("".join(rng.choices("aaaaé😀", k=length)) for length in (64, 200))
    probes = [tuple(map(rng.randrange, (70, 205, 5))) for _ in range(3000)]
    rows = [
        (left, right, probes),
        ("a", None, [(0, None, 1), (-1, 0, 0), None]),
        (None, "a", None),
    ]
    df = spark.createDataFrame(rows, f"left string, right string, {PROBE_SCHEMA}")
    actual = df.select(probe_spans("left", "right", col("probes"))).collect()

    def compare(left_start, right_start, length):
        in_bounds = left_start + length <= len(left) and right_start + length <= len(
            right
        )
        prefix_length = len(commonprefix([left[left_start:], right[right_start:]]))
        return in_bounds and prefix_length >= length, prefix_length

    assert [row[0] for row in actual] == [
        [compare(*probe) for probe in probes],
        [None] * 3,
        [],
    ]


def test_supports_multiple_fingerprints_in_one_select(spark):
    row = spark.range(1).select(fingerprint(lit("a")), fingerprint(lit("b"))).first()
    assert tuple(row) == (reference_fingerprint("a"), reference_fingerprint("b"))
