"""Column expressions for composite keys."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, md5

# Placeholder for null key columns, matching the surrogate keys in existing warehouses.
NULL_KEY_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def all_not_null(*columns: str) -> Column:
    """Return true where all columns are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hex digest of the columns cast to strings and joined by hyphens; never null."""
    parts = [
        coalesce(col(name).cast("string"), lit(NULL_KEY_PLACEHOLDER))
        for name in columns
    ]
    return md5(concat_ws("-", *parts))
