"""Join WARC records into captures, regardless of source file or record order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_prepend,
    array_sort,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    lit,
    md5,
    struct,
    when,
)

from housetide.operators.joins import null_safe_join, semi_join
from housetide.sources.scratch import materialize

_RESPONSE_TYPES = ("response", "revisit", "resource")


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture: ``capture_id``, ``response``, ``requests`` and ``metadata``.

    ``records`` must have ``record_id``, ``record_type`` and ``concurrent_to``. All input columns
    are nested in the output, so drop unneeded ones first. The input is materialized so that each
    file is parsed only once.

    Each response, revisit or resource record defines a capture, keyed by its record id. A request
    or metadata record matches it if either references the other in ``concurrent_to``. Metadata can
    also match through the capture's request. A record that matches several captures is assigned to
    the lowest id, and unmatched records are kept in captures with a null response. Records of any
    other type, or with a null type, are dropped. Duplicate responses produce duplicate rows, while
    request and metadata records are deduplicated. A missing id falls back to a content hash.
    """
    record_id = coalesce("record_id", md5(struct("*").cast("string")))
    nested = materialize(records).select(
        record_id.alias("id"),
        coalesce(array_compact("concurrent_to"), array()).alias("named"),
        struct("*").alias("record"),
    )
    record_type = col("record.record_type")
    responses = nested.filter(record_type.isin(*_RESPONSE_TYPES))
    capture_lookup = responses.select(
        _explode_linked_ids().alias("member"), _capture_key(col("id"), stray=False)
    )
    requests = _assign_records_to_captures(
        nested.filter(record_type == "request"), capture_lookup
    )
    capture_lookup = capture_lookup.union(requests.select("id", "found"))
    metadata = _assign_records_to_captures(
        nested.filter(record_type == "metadata"), capture_lookup
    )

    related_records = (
        requests.union(metadata)
        .groupBy("found.stray", "found.capture_id")
        .agg(
            _records_of_type("request").alias("requests"),
            _records_of_type("metadata").alias("metadata"),
        )
    )
    captures = responses.selectExpr("id AS capture_id", "record AS response")
    # Equivalent to a full outer join, for which Spark cannot split skewed partitions.
    return (
        null_safe_join(captures, related_records, ["capture_id"], "left")
        .unionByName(related_records.filter("stray"), allowMissingColumns=True)
        .withColumns(
            {name: coalesce(name, array()) for name in ("requests", "metadata")}
        )
        .drop("stray")
    )


def with_originals(captures: DataFrame) -> DataFrame:
    """Add an ``original`` column with the capture that holds each revisit's payload.

    The column is null for non-revisits and when the original is missing from the input.
    """
    materialized = materialize(captures.drop("original"))
    original_id = when(
        col("response.record_type") == "revisit", col("response.refers_to")
    )
    revisits = materialized.filter(original_id.isNotNull())
    revisits = revisits.select(
        struct("*").alias("capture"), original_id.alias("wanted")
    )
    candidates = materialized.select(
        col("capture_id").alias("wanted"), struct("*").alias("original")
    )
    originals = semi_join(candidates, revisits, ["wanted"]).dropDuplicates(["wanted"])
    resolved = null_safe_join(revisits, originals, ["wanted"], "left").select(
        "capture.*", "original"
    )
    return resolved.unionByName(
        materialized.filter(original_id.isNull()), allowMissingColumns=True
    )


def _explode_linked_ids() -> Column:
    return explode(array_prepend("named", col("id")))


def _capture_key(capture_id: Column, stray: bool) -> Column:
    """Build a key from a no-response flag and a capture id. Captures with a response sort first."""
    return struct(lit(stray).alias("stray"), capture_id.alias("capture_id")).alias(
        "found"
    )


def _assign_records_to_captures(
    records: DataFrame, capture_lookup: DataFrame
) -> DataFrame:
    """Return each record with its capture key in ``found``.

    Unmatched records fall back to the lowest id they reference, then to their own id. The lookup is
    first reduced to one capture per join key, so duplicates on both sides do not fan out.
    """
    deduplicated_lookup = capture_lookup.groupBy("member").agg(
        F.min("found").alias("found")
    )
    fallback = _capture_key(F.min(coalesce(array_min("named"), "id")), stray=True)
    return (
        null_safe_join(
            records.withColumn("member", _explode_linked_ids()),
            deduplicated_lookup,
            ["member"],
            "left",
        )
        .groupBy("id")
        .agg(
            coalesce(F.min("found"), fallback).alias("found"),
            first("record").alias("record"),
        )
    )


def _records_of_type(record_type: str) -> Column:
    """Collect a capture's records of the given type, sorted by id."""

    def compare_ids(left: Column, right: Column) -> Column:
        return when(left.id < right.id, -1).when(left.id > right.id, 1).otherwise(0)

    matching = when(col("record.record_type") == record_type, struct("id", "record"))
    return array_sort(collect_list(matching), compare_ids).record
