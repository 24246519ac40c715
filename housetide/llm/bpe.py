"""Byte-pair encoding (BPE) with a backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of its own text. The encoder therefore never applies merges. It picks the longest token compatible
with the previous one and backtracks if there is none. No position is entered twice, so the running
time is linear in the text length.
"""

import re
from array import array
from collections.abc import Callable, Sequence
from functools import cached_property
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from housetide.llm.arrays import get_bytes_and_offsets, sliced_arrow_udf
from housetide.llm.expressions import text_or_empty
from housetide.llm.vocabulary import (
    NUM_BYTE_TOKENS,
    Vocabulary,
    piece_pattern,
    read_vocabulary,
)
from housetide.session import runs_in_tasks

_MAX_CACHE_ENTRIES = 690_000
_MAX_CACHE_KEY_LENGTH = 40
# A space followed by a non-whitespace character always starts a new pre-tokenization piece.
_WORD_PATTERN = re.compile(r"(?s).[^ ]*(?: (?!\S)[^ ]*)*")


class Tokenizer:
    """Encode and decode columns with one vocabulary. Executors do not need access to ``path``.

    Both methods process texts of any length whole. They read only the input column and do not
    shuffle, so duplicate rows get identical results and empty input produces empty output.
    """

    def __init__(self, path: str | Path):
        vocabulary = read_vocabulary(path)
        self.encoder = Encoder(vocabulary, piece_pattern())
        self.decoder = Decoder(vocabulary.spellings)

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, returning an empty array for null or empty text.

        No special tokens are added, but any that appear literally in the text map to their ids.
        """
        return sliced_arrow_udf(self.encoder.encode, "array<int>")(text_or_empty(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids, returning an empty string for null.

        Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        return sliced_arrow_udf(self.decoder.decode, "string")(coalesce(ids, F.array()))


@runs_in_tasks
class Encoder:
    """Backtracking BPE encoder whose lookup tables identify tokens by rank."""

    def __init__(self, vocabulary: Vocabulary, piece_regex: re.Pattern):
        self._ids, self._halves, token_bytes, self._added = vocabulary
        self._pieces = piece_regex
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._merges = {pair: rank for rank, pair in enumerate(self._halves) if pair}

        # The automaton works on strings, so represent each byte as its Latin-1 character.
        tokens = [token_bytes[token_id].decode("latin-1") for token_id in self._ids]
        reachable_tokens = {tokens[rank]: rank for rank in self._reachable_ranks()}
        self._lengths = array("H", map(len, tokens))
        self._shorter = [_longest_prefix(token, reachable_tokens) for token in tokens]
        self._automaton = ahocorasick.Automaton()
        for token, rank in reachable_tokens.items():
            self._automaton.add_word(token, (len(token) - 1, rank))
        self._automaton.make_automaton()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode non-null texts as lists of token ids."""
        packed = pa.array(map(self._encode_text, texts.to_pylist()), pa.large_binary())
        data, offsets = get_bytes_and_offsets(packed)
        return pa.ListArray.from_arrays(offsets // 4, data.view(np.int32))

    def _encode_text(self, text: str) -> bytes:
        encoded = []
        for part in self._added_pattern.split(text):
            if part in self._added:
                encoded.append(array("i", [self._added[part]]))
            else:
                encoded += map(self._encoded.__getitem__, _WORD_PATTERN.findall(part))
        return b"".join(encoded)

    def _encode_word(self, word: str) -> bytes:
        pieces = (
            [word] if word.removeprefix(" ").isalpha() else self._pieces.findall(word)
        )
        if len(pieces) == 1:
            return self._backtrack(word)
        return b"".join(map(self._encoded.__getitem__, pieces))

    def _backtrack(self, piece: str) -> bytes:
        data = piece.encode().decode("latin-1")
        lengths = self._lengths
        prefix_ranks = self._shorter
        compatible = self._compatible
        # Matches are ordered by end position, so the last one for each start is the longest.
        longest_match = [None] * (len(data) + 1)
        for last_index, (distance_to_start, rank) in self._automaton.iter(data):
            longest_match[last_index - distance_to_start] = rank
        stack = []
        is_dead_end = bytearray(len(longest_match))
        position, token = 0, longest_match[0]
        while token is not None:
            end = position + lengths[token]
            if not is_dead_end[end] and (not stack or compatible[stack[-1], token]):
                stack.append(token)
                position, token = end, longest_match[end]
            elif (token := prefix_ranks[token]) is None:
                is_dead_end[position] = True
                token = stack.pop()
                position -= lengths[token]
        return array("i", [self._ids[rank] for rank in stack]).tobytes()

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Return True if no merge below ``rank_limit`` crosses the boundary between two tokens.

        The merges that built the tokens are undone in reverse order. Equal-rank merges apply left
        to right, so a cross-boundary merge comes after one on the left and before one on the right.
        """
        while self._merges.get((left, right), rank_limit) >= rank_limit:
            if left < NUM_BYTE_TOKENS and right < NUM_BYTE_TOKENS:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                rank_limit = right + 1
                right = self._halves[right][0]
        return False

    def _reachable_ranks(self) -> set[int]:
        """Return the ranks of tokens that are the encoding of their own text; no others occur."""
        reachable = set(range(NUM_BYTE_TOKENS))
        for pair, rank in self._merges.items():
            if reachable.issuperset(pair) and self._stay_apart(*pair, rank):
                reachable.add(rank)
        return reachable

    @cached_property
    def _compatible(self) -> dict[tuple[int, int], bool]:
        return _BoundedCache(lambda pair: self._stay_apart(*pair, len(self._halves)))

    @cached_property
    def _encoded(self) -> dict[str, bytes]:
        return _BoundedCache(self._encode_word)


class Decoder:
    """Decoder backed by the concatenated bytes of all tokens and an offset table indexed by id."""

    def __init__(self, token_bytes: list[bytes]):
        self._data = np.frombuffer(b"".join(token_bytes), np.uint8)
        # Unknown ids map to an empty sentinel entry after the last id.
        self._unknown = len(token_bytes)
        self._offsets = np.cumsum([0, *map(len, token_bytes), 0])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode non-null lists of token ids into strings."""
        ids = pc.fill_null(id_lists.flatten(), -1).to_numpy().astype(np.int64)
        ids[(ids < 0) | (ids > self._unknown)] = self._unknown
        src_offsets = self._offsets[ids]
        lengths = self._offsets[ids + 1] - src_offsets
        dst_offsets = np.append(0, lengths.cumsum())
        data = self._data[
            np.repeat(src_offsets - dst_offsets[:-1], lengths)
            + np.arange(dst_offsets[-1])
        ]
        ends = dst_offsets[id_lists.value_lengths().to_numpy().cumsum()]
        texts = [
            part.tobytes().decode(errors="replace")
            for part in np.split(data, ends)[:-1]
        ]
        return pa.array(texts, pa.string())


class _BoundedCache(dict):
    """Memoization cache that stores only short keys and is cleared when full."""

    def __init__(self, func: Callable):
        super().__init__()
        self._function = func

    def __missing__(self, key: Sequence) -> object:
        value = self._function(key)
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            if len(self) >= _MAX_CACHE_ENTRIES:
                self.clear()
            self[key] = value
        return value


def _longest_prefix(token: str, ranks: dict[str, int]) -> int | None:
    prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
    return next((ranks[prefix] for prefix in prefixes if prefix in ranks), None)
