"""Detect and redact personally identifiable information (PII) using only built-in Spark functions.

A regular expression finds candidate spans, a validator checks them, and context words adjust their
scores. The column functions process texts of any length without truncation. They are row-wise and
require no shuffle, so duplicate rows get identical results and empty input produces empty output.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    coalesce,
    concat,
    concat_ws,
    exists,
    flatten,
    get,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from housetide.llm import validators
from housetide.llm.expressions import let, prefix_scan, text_or_empty

# Context window size in characters. The window also stops at the next candidate of the same kind.
_REACH_BEFORE, _REACH_AFTER = 40, 20
_SUPPORT, _DOUBT = 0.35, -0.2
# Words suggesting that a number identifies an object rather than a person.
_NEGATIVE_CONTEXT_WORDS = "invoice|isbn|order|serial|tracking|version"
_CARD_CONTEXT_WORDS = "amex|card|credit|debit|mastercard|visa"
_PHONE_CONTEXT_WORDS = "call|cell|fax|mobile|phone|tel|telephone"


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    ``pattern`` finds leftmost, non-overlapping matches; those that fail ``is_valid`` are dropped
    without a retry. ``score`` is the base score, which is boosted by the context ``words``.
    A text is searched only if it contains the ``marker`` character, or a digit if that is None.
    A ``secondary`` kind is reported only where no other span covers it.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    words: str
    marker: str | None = None
    secondary: bool = False


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear
# and avoid stack overflows on long runs of letters or digits.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        0.8,
        "contact|e-mail|email|mail|write",
        marker="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        validators.has_byte_parts,
        0.7,
        "address|client|host|ip|server",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        validators.is_card_number,
        0.7,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        validators.has_phone_length,
        0.7,
        _PHONE_CONTEXT_WORDS,
        marker="+",
    ),
)
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: (?![A-Z]+\b)[A-Z0-9]{1,4}){2,7})\b",
        validators.passes_mod_97,
        0.8,
        "account|bank|iban|transfer",
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        validators.is_issuable_ssn,
        0.3,
        "social security|ssn|taxpayer",
    ),
    Recognizer(
        "routing_number",
        r"(?<![0-9])[0-9]{9}(?![0-9])",
        validators.passes_routing_checksum,
        0.2,
        "aba|routing|transit",
    ),
    # The last two also catch numbers that the base patterns merge with an adjacent number.
    Recognizer(
        "adjacent_card",
        r"(?<![0-9.])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])",
        validators.is_card_number,
        0.5,
        _CARD_CONTEXT_WORDS,
        secondary=True,
    ),
    Recognizer(
        "national_phone",
        r"(?:\+1 ?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        validators.has_phone_length,
        0.5,
        _PHONE_CONTEXT_WORDS,
        marker="(",
        secondary=True,
    ),
)


def find_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> Column:
    """Return the PII spans in a text that score at least ``threshold``.

    Each span has a ``kind``, a ``score`` from 0 to 1, ``start`` and ``end`` in code points, and
    ``byte_start`` and ``byte_end`` in UTF-8 bytes; ends are exclusive. Spans are sorted by start,
    then descending length, then recognizer order, and different kinds may overlap. Null or empty
    text has no spans. At the default threshold, context never removes a base recognizer's span.
    """
    secondary_kinds = [
        recognizer.kind for recognizer in recognizers if recognizer.secondary
    ]

    def detect_spans(full_text: Column) -> Column:
        candidates_by_kind = let(
            full_text.rlike("[0-9]"),
            lambda has_digit: array(
                *(
                    _find_candidates(full_text, has_digit, recognizer)
                    for recognizer in recognizers
                )
            ),
        )
        keyed_spans = flatten(
            array_compact(transform(candidates_by_kind, _candidates_to_spans))
        )
        return sort_array(
            F.filter(keyed_spans, lambda entry: entry.span.score >= threshold)
        ).span

    def drop_covered_secondary_spans(spans: Column) -> Column:
        nullable_spans = zip_with(
            spans,
            _running_max_end(spans),
            lambda span, max_end: when(
                ~span.kind.isin(secondary_kinds) | (span.byte_end > max_end), span
            ),
        )
        return array_compact(nullable_spans)

    return let(let(text_or_empty(text), detect_spans), drop_covered_secondary_spans)


def redact(text: Column | str, spans: Column) -> Column:
    """Replace each span from ``find_spans`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged into one placeholder, named after the first. Text without spans is
    returned unchanged, and nulls are preserved.
    """

    def mask_spans(pii_spans: Column, text_bytes: Column) -> Column:
        def build_segment(span: Column, max_end: Column) -> Column:
            # The last segment has a null span and holds the trailing text.
            gap_end = coalesce(span.byte_start, length(text_bytes))
            gap_text = substring(text_bytes, max_end + 1, gap_end - max_end).cast(
                "string"
            )
            placeholder = concat(lit("<"), upper(span.kind), lit(">"))
            return when(gap_end >= max_end, concat_ws("", gap_text, placeholder))

        return concat_ws(
            "", zip_with(pii_spans, _running_max_end(pii_spans), build_segment)
        )

    text_bytes = text_or_empty(text).cast("binary")
    redacted = let(
        spans,
        lambda pii_spans: when(
            size(pii_spans) > 0, let(text_bytes, lambda raw: mask_spans(pii_spans, raw))
        ),
    )
    return coalesce(redacted, text)


def _find_candidates(text: Column, has_digit: Column, recognizer: Recognizer) -> Column:
    """Return a recognizer's matches, or null if none is valid. Invalid matches get a null score."""

    def build_candidates(matches: Column, gaps: Column) -> Column:
        def build_candidate(match: Column, index: Column) -> Column:
            before = get(gaps, index)
            after = get(gaps, index + 1)
            score = when(recognizer.is_valid(match), _score(recognizer, before, after))
            return struct(
                lit(recognizer.kind).alias("kind"),
                match.alias("match"),
                score.alias("score"),
                (length(before) + length(match)).alias("advance"),
                (octet_length(before) + octet_length(match)).alias("byte_advance"),
            )

        return transform(matches, build_candidate)

    def validate_matches(matches: Column) -> Column:
        candidates = let(
            split(text, recognizer.pattern),
            lambda gaps: build_candidates(matches, gaps),
        )
        return when(
            exists(matches, lambda match: recognizer.is_valid(match)), candidates
        )

    may_match = text.contains(recognizer.marker) if recognizer.marker else has_digit
    matches = regexp_extract_all(text, lit(recognizer.pattern), 0)
    return when(may_match, let(matches, validate_matches))


def _score(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context = concat_ws(
        " ", right(before, lit(_REACH_BEFORE)), left(after, lit(_REACH_AFTER))
    )

    def get_adjustment(words: str, amount: float) -> Column:
        return when(context.rlike(rf"(?i)\b(?:{words})\b"), amount).otherwise(0.0)

    score = (
        recognizer.score
        + get_adjustment(recognizer.words, _SUPPORT)
        + get_adjustment(_NEGATIVE_CONTEXT_WORDS, _DOUBT)
    )
    return F.round(greatest(least(score, lit(1.0)), lit(0.0)), 6)


def _candidates_to_spans(proposals: Column, kind_number: Column) -> Column:
    """Convert one recognizer's candidates to structs of a sort ``key`` and a ``span``."""

    def build_span(candidate: Column, ends: Column) -> Column:
        start = ends.end - length(candidate.match)
        fields = struct(
            candidate.kind.alias("kind"),
            start.alias("start"),
            ends.end.alias("end"),
            candidate.score.alias("score"),
            (ends.byte_end - octet_length(candidate.match)).alias("byte_start"),
            ends.byte_end.alias("byte_end"),
        )
        return struct(
            array(start, -ends.end, kind_number).alias("key"), fields.alias("span")
        )

    ends = zip_with(
        prefix_scan(proposals.advance, lambda acc, x: acc + x),
        prefix_scan(proposals.byte_advance, lambda acc, x: acc + x),
        lambda end, byte_end: struct(end.alias("end"), byte_end.alias("byte_end")),
    )
    return when(proposals.isNotNull(), zip_with(proposals, ends, build_span))


def _running_max_end(spans: Column) -> Column:
    """Return the maximum ``byte_end`` preceding each span, followed by the overall maximum."""
    running_max = prefix_scan(spans.byte_end, lambda acc, x: greatest(acc, x))
    return array_prepend(running_max, lit(0).cast("long"))
