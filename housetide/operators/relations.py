"""Helpers to union summaries of multiple relations."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_with_label(
    relations: Mapping[str, DataFrame], label_col: str = "relation"
) -> DataFrame:
    """Union relations with the same columns, prepending each relation's name as ``label_col``."""
    labelled = [
        df.select(lit(name).alias(label_col), "*") for name, df in relations.items()
    ]
    return reduce(DataFrame.unionByName, labelled)


def count_rows_by_relation(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per relation with its name and ``row_count``."""
    counts = {
        name: df.selectExpr("count(*) AS row_count") for name, df in relations.items()
    }
    return union_with_label(counts)
