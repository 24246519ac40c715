"""Load a byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library."""

import json
import re
import sys
from collections.abc import Callable
from functools import cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from housetide.functions.names import WHITESPACE
from housetide.session import runs_in_tasks

NUM_BYTE_TOKENS = 256
# Bytes that the tokenizer file stores as is; the rest are mapped to code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@runs_in_tasks
class Vocabulary(NamedTuple):
    """BPE tokens ordered by rank: the 256 byte tokens, then one token per merge, in merge order.

    ``ids`` maps each rank to its token id, and ``halves`` to the pair of ranks it was merged from.
    ``spellings`` maps token ids to bytes. ``added`` maps added tokens, which are never split, to ids.
    """

    ids: list[int]
    halves: list[tuple[int, int] | None]
    spellings: list[bytes]
    added: dict[str, int]


def read_vocabulary(path: str | Path) -> Vocabulary:
    """Read a tokenizer file, rejecting configs that would produce different ids than plain BPE."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    non_printable = sorted(set(range(NUM_BYTE_TOKENS)) - set(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {
        chr(NUM_BYTE_TOKENS + index): byte for index, byte in enumerate(non_printable)
    }

    ranks = dict(char_to_byte)
    merge_pairs = [None] * NUM_BYTE_TOKENS
    for merge in config["model"]["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if left + right in ranks or left not in ranks or right not in ranks:
            raise ValueError(
                f"{path} does not build each token once, from earlier tokens"
            )
        ranks[left + right] = len(merge_pairs)
        merge_pairs.append((ranks[left], ranks[right]))

    vocab = config["model"]["vocab"]
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    id_to_bytes = {token_id: text.encode() for text, token_id in added_tokens.items()}
    id_to_bytes |= {
        vocab[text]: bytes(map(char_to_byte.get, text))
        for text in vocab.keys() - added_tokens.keys()
    }
    return Vocabulary(
        [vocab[token] for token in sorted(ranks, key=ranks.get)],
        merge_pairs,
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)],
        added_tokens,
    )


@cache
def piece_pattern() -> re.Pattern:
    """Return the byte-level pre-tokenizer regex. Merges never cross the boundaries of its matches.

    Letter and number classes are built from Arrow's Unicode tables, as ``re`` has no such classes.
    """
    letters = _character_class(pc.utf8_is_alpha)
    numbers = _character_class(pc.utf8_is_numeric)
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+"
        f"| ?[^{WHITESPACE}{letters}{numbers}]+"
        f"|[{WHITESPACE}]+(?![^{WHITESPACE}])|[{WHITESPACE}]+"
    )


def _character_class(predicate: Callable[[pa.Array], pa.Array]) -> str:
    code_points = np.r_[1:0xD800, 0xE000 : sys.maxunicode + 1].astype(np.uint32)
    matches = code_points[np.asarray(predicate(pa.array(code_points.view("U1"))))]
    runs = np.split(matches, np.flatnonzero(np.diff(matches) > 1) + 1)
    return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(map(model.get, model_options))
        and not any(
            any(map(token.get, token_options)) for token in config["added_tokens"]
        )
    )
