"""Audits of rows that cleaning drops or retains without a matching state."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    regexp_extract_all,
    split,
    upper,
    when,
    year,
)

from housetide.functions.names import has_state_suffix, state_code
from housetide.operators.joins import null_safe_join
from housetide.plans.cleaning import (
    prepare_dedup_candidates,
    drop_missing_state,
    survivors,
    with_state,
)
from housetide.sources.scratch import materialize, write_table

_LINEAGE_COLUMNS = ("source_file", "source_row")


def audit_cleaning(
    lake_rows: DataFrame, states: DataFrame, dropped_location: str
) -> DataFrame:
    """Write dropped rows with their ``reason`` and lineage, and return yearly counts by outcome.

    ``lake_rows`` must be read directly from Parquet. The file path and row index distinguish exact
    duplicates and provide a skew-free key for the anti join with the retained rows.
    """
    source_df = lake_rows.selectExpr(
        "*", "_metadata.file_path AS source_file", "_metadata.row_index AS source_row"
    )
    retained_df = materialize(
        survivors(
            prepare_dedup_candidates(source_df, states, carry=_LINEAGE_COLUMNS),
            tie_breakers=_LINEAGE_COLUMNS,
        ).selectExpr(
            *_LINEAGE_COLUMNS, "period_begin", "state_name IS NULL AS unknown_state"
        )
    )
    drop_reason = (
        when(col("active_listings").isNull(), "no_listings")
        .when(has_state_suffix("region_name"), "duplicate")
        .otherwise("no_state")
    )
    dropped_df = null_safe_join(
        source_df, retained_df.select(*_LINEAGE_COLUMNS), _LINEAGE_COLUMNS, "left_anti"
    )
    dropped_df = write_table(
        dropped_df.withColumn("reason", drop_reason), dropped_location
    )
    return (
        dropped_df.select("period_begin", "reason")
        .unionByName(
            retained_df.select("period_begin", "unknown_state"),
            allowMissingColumns=True,
        )
        .groupBy(year("period_begin").alias("period_year"))
        .agg(
            expr("count(*) AS rows_in"),
            expr("count_if(reason = 'no_listings') AS no_listings"),
            expr("count_if(reason = 'no_state') AS no_state"),
            expr("count_if(reason = 'duplicate') AS duplicates"),
            expr("count_if(reason IS NULL) AS rows_kept"),
            expr("count_if(unknown_state) AS kept_unknown_state"),
        )
    )


def find_unmatched_region_names(feed_df: DataFrame, states: DataFrame) -> DataFrame:
    """Return region names whose state code is not in the lookup table, with a suggested state.

    A state is a candidate if a segment after any comma starts with its code or name, matching
    whole words case-insensitively. Exact matches, optionally followed by ``metro area``, rank
    first. Ties go to the later segment, then to the match with more tokens.
    """
    name_counts_df = (
        drop_missing_state(feed_df)
        .groupBy("region_name")
        .agg(count("*").alias("row_count"))
    )
    joined_df = with_state(
        name_counts_df.withColumn("state_code", state_code("region_name")), states
    )
    state_tokens_df = states.select(
        explode(array(_tokenize("state_code_id"), _tokenize("state_name"))).alias(
            "spelling"
        ),
        col("state_name").alias("suggestion"),
    )
    is_prefix_match = expr(
        "piece_no > 0 AND get(words, 0) = get(spelling, 0) "
        "AND slice(words, 1, size(spelling)) = spelling"
    )
    has_extra_tokens = "words NOT IN (spelling, spelling || array('METRO', 'AREA'))"
    rank_key = f"struct({has_extra_tokens}, -piece_no, -size(spelling), suggestion)"
    best_match = expr(
        f"min_by(suggestion, {rank_key}) FILTER (WHERE suggestion IS NOT NULL)"
    )
    return (
        joined_df.filter("state_name IS NULL")
        .select("*", posexplode(split("region_name", ",")).alias("piece_no", "piece"))
        .withColumn("words", _tokenize("piece"))
        .join(state_tokens_df, is_prefix_match, "left")
        .groupBy("region_name", "state_code", "row_count")
        .agg(best_match.alias("suggested_state"))
    )


def _tokenize(column: str) -> Column:
    return regexp_extract_all(upper(column), lit(r"\p{L}+"), 0)
