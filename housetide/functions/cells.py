"""Strict parsing of snapshot TSV fields."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, ltrim, regexp_replace, split, when

NULL_MARKER = "NA"

# The formats used by the feed. Spark's casts alone would also accept "5d" as a number and
# "2024" as a date.
_TYPE_PATTERNS = {
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    "double": "[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?",
    "timestamp_ntz": "[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?",
}
# Matches a field enclosed in double quotes and captures its contents.
_QUOTED_FIELD_PATTERN = r'"(?<![^\t]")([^\t]*)"(?![^\t])'


def parse_field(column: str, data_type: str) -> Column:
    """Parse a string column as ``data_type``, returning null for empty or invalid values."""
    if data_type == "string":
        return expr(f"IF({column} = '', NULL, {column})")
    matches_format = f"{column} RLIKE r'^{_TYPE_PATTERNS[data_type]}\\z'"
    return expr(f"IF({matches_format}, try_cast({column} AS {data_type}), NULL)")


def split_tsv_line(line: Column) -> Column:
    """Split a line on every tab, stripping the double quotes that enclose a field."""
    unquoted = when(
        line.contains('"'), regexp_replace(line, _QUOTED_FIELD_PATTERN, "$1")
    )
    return split(unquoted.otherwise(line), "\t")


def is_blank(line_col: str) -> Column:
    """Return true if a line is empty or contains only spaces and tabs."""
    return ltrim(line_col, lit(" \t")) == ""
