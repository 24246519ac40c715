"""Parsing of region labels such as ``Alder, TX metro area`` and ``Dale County, TX``."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, lit, substring, substring_index, when

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def has_state_suffix(label_col: str) -> Column:
    """Return true if the label contains a comma, which is expected to precede the state."""
    return col(label_col).contains(",")


def extract_place_name(label_col: str) -> Column:
    """Extract the untrimmed text before the first comma."""
    return substring_index(label_col, ",", 1)


def state_part(label_col: str) -> Column:
    """Extract the second comma-separated field, or null if the label has no comma."""
    first_two_parts = substring_index(label_col, ",", 2)
    return when(has_state_suffix(label_col), substring_index(first_two_parts, ",", -1))


def state_code(label_col: str) -> Column:
    """Extract the state code: the first three characters of ``state_part``, trimmed.

    Parsing is positional: a multi-state metro gets its first state, and a malformed label
    yields a code that matches no state.
    """
    return btrim(substring(state_part(label_col), 1, 3), lit(WHITESPACE))
