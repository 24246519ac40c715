"""Checksum and range validators for candidate PII matches."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    forall,
    get,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    substr,
    transform,
    when,
)

from housetide.llm.expressions import let

_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def is_card_number(match: Column) -> Column:
    """Check that the match has 13 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = when(digit < 5, digit * 2).otherwise(digit * 2 - 9)
        return when(index % 2 == 1, doubled).otherwise(digit)

    def is_valid(digits: Column) -> Column:
        passes_luhn = _checksum(reverse(digits), luhn_term) % 10 == 0
        return when(length(digits).between(13, 19), passes_luhn).otherwise(False)

    return let(_extract_digits(match), is_valid)


def passes_mod_97(match: Column) -> Column:
    """Check an IBAN's length and mod-97 checksum.

    With the first four characters moved to the end and A-Z mapped to 10-35, the remainder must be 1.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    compact = replace(match, lit(" "))
    rotated = concat(substr(compact, lit(5)), left(compact, lit(4)))
    remainder = aggregate(split(rotated, ""), lit(0), update_remainder)
    return length(compact).between(15, 34) & (remainder == 1)


def passes_routing_checksum(match: Column) -> Column:
    """Check a US bank routing number: digits weighted 3, 7, 1 must sum to a multiple of 10."""
    weights = lit([3, 7, 1])
    return (
        _checksum(match, lambda digit, index: digit * get(weights, index % 3)) % 10 == 0
    )


def has_byte_parts(match: Column) -> Column:
    """Check that every dot-separated octet is at most 255, allowing leading zeros."""
    return forall(split(match, r"\."), lambda octet: octet.rlike(f"^{_OCTET_PATTERN}$"))


def has_phone_length(match: Column) -> Column:
    """Check that the match has 9 to 15 digits."""
    return length(_extract_digits(match)).between(9, 15)


def is_issuable_ssn(match: Column) -> Column:
    """Reject US Social Security numbers whose area, group or serial number is never issued."""
    return ~match.rlike("^(?:000|666|9)|-00-|-0000$")


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _checksum(digits: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    terms = transform(
        split(digits, ""), lambda digit, index: term_fn(digit.cast("int"), index)
    )
    return aggregate(terms, lit(0), lambda acc, x: acc + x)
