"""Language identification by cross-parsing, following Ziv and Merhav (1993).

Each language has an exemplar, a reference text built from passages of its labelled texts. An input
text is parsed greedily, left to right, into the longest phrases found in an exemplar. The number of
bits needed to encode those phrases estimates the cross entropy, and the language with the shortest
encoding is selected.
"""

import math
import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, broadcast, col, pmod, xxhash64

from housetide.llm.arrays import sliced_arrow_udf, slices
from housetide.llm.expressions import text_or_empty
from housetide.llm.sampling import sample_to_byte_limit
from housetide.session import runs_in_tasks
from housetide.sources.scratch import materialize

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_NON_LETTER_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_PASSAGE_PATTERN = re.compile(rb"(?: [^ ]+){1,32}")
# Parsing is vectorized across texts, so slices are large. For small batches a plain loop is faster.
_SLICE_BYTES = 20 << 20
_MIN_VECTORIZED_BATCH = 48
# A phrase is encoded as its offset in the exemplar plus this many bits for its length or a literal.
_BITS_PER_LENGTH = 8


@dataclass(frozen=True)
class SuffixAutomaton:
    """The suffix automaton of an exemplar, stored as (state, byte, next state) rows.

    States 0 to 255 indicate that a new phrase has just started with that byte. Missing transitions
    lead to one of them, so a single table lookup either extends the match or starts a new phrase.
    """

    edges: np.ndarray
    exemplar_bytes: int

    @classmethod
    def of(cls, exemplar: bytes) -> "SuffixAutomaton":
        """Build the automaton in time linear in the exemplar's length."""
        transitions = _build_suffix_automaton(exemplar)
        rows = [(byte, transitions[state]) for byte, state in transitions[0].items()]
        rows += enumerate(transitions, 256)
        edges = [
            (state, byte, 256 + target)
            for state, row in rows
            for byte, target in row.items()
        ]
        return cls(np.array(edges, np.int32).reshape(-1, 3), len(exemplar))

    def count_phrases(self, texts: "_Abreast") -> np.ndarray:
        """Count the longest-match phrases in each text. An unknown byte counts as one phrase."""
        byte_to_symbol, alphabet_size, table = self._dense_table()
        restart_limit = alphabet_size * alphabet_size
        states = np.zeros(texts.count, np.intp)
        counts = np.zeros(texts.count, np.int64)
        for column in texts.columns:
            next_states = table.take(
                states[: len(column)] + byte_to_symbol.take(column)
            )
            states[: len(column)] = next_states
            counts[: len(column)] += next_states < restart_limit
        lookup = memoryview(table)
        translation = byte_to_symbol.astype(np.uint8).tobytes()
        for index, tail in enumerate(texts.rests):
            state, tail_count = int(states[index]), 0
            for symbol in tail.translate(translation):
                if (state := lookup[state + symbol]) < restart_limit:
                    tail_count += 1
            counts[index] += tail_count
        return counts[texts.places]

    def _dense_table(self) -> tuple[np.ndarray, int, np.ndarray]:
        """Return the byte-to-symbol mapping, the alphabet size and the dense transition table.

        Unknown bytes map to symbol 0, and states are stored as offsets into the table.
        """
        sources, edge_bytes, targets = self.edges.T
        is_known = np.bincount(edge_bytes, minlength=256) > 0
        byte_to_symbol = is_known.cumsum() * is_known
        alphabet_size = int(is_known.sum()) + 1
        row_count = alphabet_size + int(targets.max(initial=256)) - 255
        state_offsets = (
            np.append(byte_to_symbol, np.arange(alphabet_size, row_count))
            * alphabet_size
        )
        table = np.tile(
            np.arange(alphabet_size, dtype=np.int32) * alphabet_size, row_count
        )
        table[state_offsets[sources] + byte_to_symbol[edge_bytes]] = state_offsets[
            targets
        ]
        return byte_to_symbol, alphabet_size, table


@dataclass(frozen=True)
class LanguageModel:
    """One suffix automaton per language, sorted by language name."""

    automata: dict[str, SuffixAutomaton]

    def identify(self, text: Column | str) -> Column:
        """Return a text's ``language`` and ``score``, the probability implied by its code lengths.

        Case, ASCII digits and ASCII punctuation are ignored, and ties go to the language that sorts
        first. Returns ``und`` with score 0 if the text is null or has no letters, or if the model
        has no languages. The result depends only on the full, untruncated text, so duplicate rows
        get identical results and empty input produces empty output.
        """
        detect = partial(_detect_languages, self.automata)
        return_type = "language string, score double"
        return sliced_arrow_udf(detect, return_type, _SLICE_BYTES)(text_or_empty(text))


def fit_language_model(
    docs: DataFrame,
    label_column: str = "lang",
    text_column: str = "text",
    exemplar_bytes: int = 128 << 10,
    sample_texts: int = 1_000,
    sample_bytes: int = 8 << 20,
    max_languages: int = 200,
) -> LanguageModel:
    """Build each language's automaton on the executors from a sample of its texts.

    About ``sample_texts`` texts are sampled per language, up to ``sample_bytes``, and passages from
    across the sample form an exemplar of at most ``exemplar_bytes``. The model uses under 40 bytes
    per exemplar byte and is serialized to the tasks, so exceeding ``max_languages`` raises
    ``ValueError``. Rows with a null label or no letters are ignored; duplicate texts count once.
    """
    labelled_df = docs.select(
        col(label_column).cast("string").alias("label"),
        text_or_empty(text_column).alias("text"),
    ).filter("label IS NOT NULL")
    valid_df = labelled_df.filter(col("text").rlike(_LETTER_PATTERN))
    # Count distinct texts: duplicates are sampled together and must not lower the sampling rate.
    counts_df = materialize(
        valid_df.groupBy("label").agg(approx_count_distinct("text").alias("n"))
    )
    if counts_df.count() > max_languages:
        raise ValueError(f"{label_column} has more than {max_languages} values")
    sampled_df = valid_df.join(broadcast(counts_df), "label").filter(
        pmod(xxhash64("text"), "n") < sample_texts
    )

    def build_automaton(table: pa.Table) -> pa.Table:
        automaton = SuffixAutomaton.of(
            _build_exemplar(table["text"].combine_chunks(), exemplar_bytes)
        )
        edges = automaton.edges.tobytes()
        size = automaton.exemplar_bytes
        return pa.table({"label": table["label"][:1], "edges": [edges], "size": [size]})

    training_df = sample_to_byte_limit(sampled_df, col("label"), sample_bytes)
    automata_df = training_df.groupBy("group").applyInArrow(
        build_automaton, "label string, edges binary, size long"
    )
    return LanguageModel(
        {
            label: SuffixAutomaton(np.frombuffer(edges, np.int32).reshape(-1, 3), size)
            for label, edges, size in sorted(automata_df.collect())
        }
    )


@runs_in_tasks
def phrase_counts(
    texts: Sequence[bytes], automata: Sequence[SuffixAutomaton]
) -> np.ndarray:
    """Return a matrix of phrase counts with one row per text and one column per automaton."""
    batch = _Abreast(texts)
    return np.column_stack([automaton.count_phrases(batch) for automaton in automata])


class _Abreast:
    """A column-major batch of texts, sorted by descending length, for vectorized parsing.

    Column i holds byte i of every text that is long enough. ``rests`` holds the tails of the
    longest texts beyond the last column, and ``places`` maps input indices to sorted positions.
    """

    def __init__(self, texts: Sequence[bytes]):
        lengths = np.array([len(text) for text in texts])
        order = np.argsort(-lengths)
        starts = (lengths.cumsum() - lengths)[order]
        lengths = lengths[order]
        num_columns = int(lengths[_MIN_VECTORIZED_BATCH:].max(initial=0))
        data = np.frombuffer(b"".join(texts), np.uint8)
        column_sizes = np.searchsorted(-lengths, -np.arange(num_columns))
        self.count = len(texts)
        self.places = np.argsort(order)
        self.columns = [
            data[offset:].take(starts[:size])
            for offset, size in enumerate(column_sizes)
        ]
        self.rests = [
            texts[index][num_columns:] for index in order[:_MIN_VECTORIZED_BATCH]
        ]


def _detect_languages(
    automata: dict[str, SuffixAutomaton], texts: pa.Array
) -> pa.Array:
    languages = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if automata:
        has_letter = np.asarray(pc.match_substring_regex(texts, _LETTER_PATTERN))
        bits_per_phrase = [
            math.log2(automaton.exemplar_bytes) + _BITS_PER_LENGTH
            for automaton in automata.values()
        ]
        bits = (
            phrase_counts(_normalize_texts(texts), list(automata.values()))
            * bits_per_phrase
        )[has_letter]
        languages[has_letter] = np.array(list(automata), object)[bits.argmin(axis=1)]
        scores[has_letter] = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(
            axis=1
        )
    return pa.StructArray.from_arrays([languages, scores], ["language", "score"])


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Convert each text to lowercase UTF-8 with a single space before and after every word."""
    return [
        b" ".join([b"", *text.translate(_NON_LETTER_TO_SPACE).split(), b""])
        for chunk in slices(texts)
        for text in pc.utf8_lower(chunk).cast(pa.large_binary()).to_pylist()
    ]


def _build_exemplar(texts: pa.Array, max_bytes: int) -> bytes:
    passages = {
        passage
        for text in _normalize_texts(texts)
        for passage in _PASSAGE_PATTERN.findall(text)
    }
    shuffled = sorted(passages, key=lambda passage: (zlib.crc32(passage), passage))
    return b"".join([*shuffled, b" "])[:max_bytes]


def _build_suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Return each state's transitions, using the online construction of Blumer et al. (1985)."""
    transitions = [{}]
    suffix_links = [-1]
    depths = [0]
    last = 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        depths.append(depths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if depths[target] > depths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            depths.append(depths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    return transitions
