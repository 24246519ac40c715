"""The star schema: one fact table and three dimensions, all derived from the cleaned rows.

Dimension rows are distinct, but their ids are not necessarily unique. A region id with two names
has two rows, and reports show each of its facts under both names.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from housetide.functions.keys import surrogate_key
from housetide.plans.cleaning import clean
from housetide.schema import METRICS
from housetide.sources.scratch import materialize

REGION_COLUMNS = ("region_id", "region_name")
REGION_TYPE_COLUMNS = ("region_type_id", "region_type")
STATE_COLUMNS = ("state_code", "state_name", "region", "division")
MEMBER_COLUMNS = (*REGION_COLUMNS, *REGION_TYPE_COLUMNS, *STATE_COLUMNS)
LABEL_COLUMNS = ("region_type", "region_name", "state_name", "region", "division")

# A region's windows with the same start date share a fact id, so never use it as a join key.
FACT_ID_COLUMNS = ("period_begin", "state_code", "region_id")


class StarSchema(NamedTuple):
    """The fact table and its dimensions, either materialized or lazy."""

    fact: DataFrame
    regions: DataFrame
    region_types: DataFrame
    states: DataFrame


def region_dimension(cleaned: DataFrame) -> DataFrame:
    """Return the distinct region id and name pairs."""
    return cleaned.select(*REGION_COLUMNS).distinct()


def region_type_dimension(cleaned: DataFrame) -> DataFrame:
    """Return the distinct region type id and label pairs."""
    return cleaned.select(*REGION_TYPE_COLUMNS).distinct()


def state_dimension(cleaned: DataFrame) -> DataFrame:
    """Return the distinct states in the data, including codes missing from the state lookup."""
    return cleaned.select(*STATE_COLUMNS).distinct()


def build_fact_table(
    cleaned: DataFrame, id_cols: Sequence[str] = FACT_ID_COLUMNS
) -> DataFrame:
    """Return the surrogate key, dimension keys and metrics of each cleaned row."""
    return drop_label_columns(with_fact_id(cleaned, id_cols))


def with_fact_id(
    cleaned: DataFrame, id_cols: Sequence[str] = FACT_ID_COLUMNS
) -> DataFrame:
    """Prepend a ``unique_id`` column containing a hash of ``id_cols``."""
    return cleaned.select(surrogate_key(*id_cols).alias("unique_id"), "*")


def drop_label_columns(cleaned: DataFrame) -> DataFrame:
    """Drop the columns that belong only in the dimension tables."""
    return cleaned.drop(*LABEL_COLUMNS)


def join_dimensions(star: StarSchema) -> DataFrame:
    """Left join the fact table to its dimensions; multiple matches produce multiple rows."""
    return (
        star.fact.join(star.region_types, "region_type_id", "left")
        .join(star.regions, "region_id", "left")
        .join(star.states, "state_code", "left")
    )


def extract_dimension_members(feed: DataFrame, states: DataFrame) -> DataFrame:
    """Extract the distinct cleaned regions with their type and state in one column-pruned scan.

    All three dimensions derive from the result. It is materialized so that joins are planned on
    actual sizes: small dimensions are broadcast, and large ones are shuffled with skew handling.
    """
    return materialize(
        clean(feed, states, metrics=()).select(*MEMBER_COLUMNS).distinct()
    )


def assemble_star(cleaned: DataFrame, members: DataFrame) -> StarSchema:
    """Build a star schema with facts from ``cleaned`` and dimensions from ``members``."""
    return StarSchema(
        build_fact_table(cleaned),
        region_dimension(members),
        region_type_dimension(members),
        state_dimension(members),
    )


def build_star_from_feed(
    feed: DataFrame, states: DataFrame, metrics: Sequence[str] = METRICS
) -> StarSchema:
    """Build the star schema from the feed, with a lazy fact table containing the given metrics."""
    return assemble_star(
        clean(feed, states, metrics), extract_dimension_members(feed, states)
    )
