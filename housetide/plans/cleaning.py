"""The cleaning model: filter invalid rows, add state attributes and deduplicate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from housetide.functions.names import has_state_suffix, extract_place_name, state_code
from housetide.functions.numbers import round_to_nine_places
from housetide.operators.ranking import first_row_per_group
from housetide.plans.staging import with_exact_types, with_standard_names
from housetide.schema import CLEANED_DESCRIPTOR_TYPES, DECIMAL_METRICS, METRICS

DESCRIPTOR_COLUMNS = tuple(CLEANED_DESCRIPTOR_TYPES)

# Rows that match on these columns are duplicates, even if their region ids differ.
DEDUP_KEY = (
    "period_begin",
    "period_end",
    "region_type",
    "region_name",
    "state_name",
    "duration",
    "active_listings",
)


def clean(
    feed: DataFrame, states: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Stage the feed, drop invalid rows, add state attributes and deduplicate.

    Every metric is a deduplication tie-breaker, which prevents column pruning. Passing a subset
    in ``metrics`` returns the same values at lower cost: tie-breakers after the last requested
    metric cannot affect the result, so they are neither read nor shuffled.
    """
    last_metric_idx = max(map(METRICS.index, metrics), default=0)
    candidates = prepare_dedup_candidates(feed, states, METRICS[: last_metric_idx + 1])
    return with_exact_types(
        survivors(candidates).selectExpr(*DESCRIPTOR_COLUMNS, *metrics, "last_updated")
    )


def prepare_dedup_candidates(
    feed: DataFrame,
    states: DataFrame,
    metrics: Sequence[str] = METRICS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return valid rows with state attributes, ready for deduplication.

    ``carry`` lists extra columns to pass through. Fractional metrics are still doubles at this
    stage, rounded so that they sort the same way as the final decimals.
    """
    df = with_standard_names(feed, carry)
    df = with_state(
        with_parsed_name(drop_missing_state(drop_missing_listings(df))), states
    )
    return df.selectExpr(
        *DESCRIPTOR_COLUMNS, *metrics, "last_updated", *carry
    ).withColumns(
        {
            name: round_to_nine_places(name)
            for name in metrics
            if name in DECIMAL_METRICS
        }
    )


def drop_missing_listings(df: DataFrame) -> DataFrame:
    """Drop rows where ``active_listings`` is null; zero is valid."""
    return df.filter("active_listings IS NOT NULL")


def drop_missing_state(df: DataFrame) -> DataFrame:
    """Drop rows whose region name has no state suffix, such as national totals."""
    return df.filter(has_state_suffix("region_name"))


def with_parsed_name(df: DataFrame) -> DataFrame:
    """Split ``region_name`` into the place name and a separate ``state_code`` column."""
    return df.withColumns(
        {
            "region_name": extract_place_name("region_name"),
            "state_code": state_code("region_name"),
        }
    )


def with_state(df: DataFrame, states: DataFrame) -> DataFrame:
    """Add the state name, census region and division; null for codes missing from the lookup."""
    return df.join(
        states.withColumnRenamed("state_code_id", "state_code"), "state_code", "left"
    )


def survivors(rivals: DataFrame, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Deduplicate on ``DEDUP_KEY``, keeping the latest row and breaking ties by lowest values.

    The ordering is total, so the result is deterministic across partitionings and task retries.
    """
    metrics = [
        name for name in rivals.columns if name in METRICS and name not in DEDUP_KEY
    ]
    order_by = [
        "last_updated DESC",
        "region_id",
        "region_type_id",
        "state_code",
        *metrics,
    ]
    return first_row_per_group(rivals, DEDUP_KEY, [*order_by, *tie_breakers])
