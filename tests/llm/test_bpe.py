import hashlib
import json
import os
import random
import struct
import sys
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers

from housetide.llm.bpe import Tokenizer
from housetide.llm.corpus import TOKENIZER_FILE, read_table
from housetide.llm.queries import token_round_trip
from housetide.llm.vocabulary import piece_pattern
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_numbered_documents,
    evaluate_per_text,
)
from tests.support import values


@pytest.fixture(scope="module")
def path():
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer(path)


@pytest.fixture(scope="module")
def library(path):
    return tokenizers.Tokenizer.from_file(str(path))


def encode_with_library(library, texts):
    return [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]


def test_encode_matches_library_on_edge_cases(path, library):
    parts = [
        *"aaeinst0123'.-=_ ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\x00",
        "'ll",
    ]
    parts += [
        "é",
        "語",
        "😀",
        "²",
        "the",
        "ing",
        "<|endoftext|>",
        "<|endof",
        "\N{IDEOGRAPHIC SPACE}",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(4000)]
    texts += [character * length for character in "a0= \n-" for length in range(1, 140)]
    texts += ["ab" * 50_000, "".join(rng.choices("acgt", k=100_000))]
    encoded = Tokenizer(path).encoder.encode(pa.array(texts))
    assert encoded.to_pylist() == encode_with_library(library, texts)


def test_pre_tokenization_matches_library_across_unicode(library):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 7),
        *range(0xE000, sys.maxunicode, 23),
    ]
    text = "".join(f"a{chr(cp)}1{chr(cp)}.{chr(cp)}" for cp in code_points)
    spans = [match.span() for match in piece_pattern().finditer(text)]
    assert spans == [span for _, span in library.pre_tokenizer.pre_tokenize_str(text)]


@pytest.mark.parametrize("seed", range(5))
def test_respects_arbitrary_merge_order_with_unreachable_tokens(path, tmp_path, seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        pair = rng.choices(tokens, k=2)
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            tokens.append("".join(pair))
            merges.append(pair)
    config = json.loads(path.read_text(encoding="utf-8"))
    vocab = [*tokens[2:], *sorted(tokenizers.pre_tokenizers.ByteLevel.alphabet())]
    config["model"] |= {"vocab": dict(zip(vocab, range(len(vocab)))), "merges": merges}
    config_path = tmp_path / "small.json"
    config_path.write_text(json.dumps(config | {"added_tokens": []}))

    texts = [
        "".join(letters)
        for size in range(1, 11)
        for letters in product("ab", repeat=size)
    ]
    expected = encode_with_library(
        tokenizers.Tokenizer.from_file(str(config_path)), texts
    )
    assert (
        Tokenizer(config_path).encoder.encode(pa.array(texts)).to_pylist() == expected
    )


def test_decode_matches_library_on_arbitrary_ids(tokenizer, library):
    rng = random.Random(1)
    id_lists = [
        rng.choices([*range(400), 50256, 50257, 10**6], k=size % 9)
        for size in range(900)
    ]
    decoded = tokenizer.decoder.decode(pa.array(id_lists)).to_pylist()
    assert decoded == library.decode_batch(id_lists, skip_special_tokens=False)


def test_edge_case_texts_round_trip_through_stored_ids(spark, tokenizer, tmp_path):
    texts = [row[1] for row in EDGE_CASE_ROWS]
    encoded_df = make_numbered_documents(spark, texts).select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    encoded_df.write.parquet(f"{tmp_path}/ids")
    stored_df = spark.read.parquet(f"{tmp_path}/ids")
    decoded = values(stored_df.select("doc_id", tokenizer.decode("ids")))
    assert [text for _, text in decoded] == [text or "" for text in texts]
    assert evaluate_per_text(spark, [], tokenizer.encode("text")) == []


def test_null_arrays_and_null_ids_decode_to_empty_strings(spark, tokenizer):
    df = spark.createDataFrame([(None,), ([None, 64, -1],)], "ids array<long>")
    assert values(df.select(tokenizer.decode("ids"))) == [("",), ("a",)]


def test_rejects_non_byte_level_vocabulary(path):
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer(path.with_name("word_bpe_49k.json"))


def test_sample_corpus_digests_match_library(spark, sample_tables, library):
    rows = values(read_table(spark, str(sample_tables), "documents"), "doc_id", "text")
    expected = [
        (
            doc_id,
            len(ids),
            hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for (doc_id, text), ids in zip(
            rows, encode_with_library(library, [text for _, text in rows])
        )
    ]
    assert values(token_round_trip(spark, str(sample_tables))) == expected
