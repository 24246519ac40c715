"""A materialized weekly price report that is updated incrementally for each delivery."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, to_date

from housetide.functions.names import extract_place_name
from housetide.jobs.ingest import find_new_rows_in_small_batch
from housetide.operators.joins import (
    null_safe_join,
    prefilter_by_key_hash,
    semi_join,
    anti_join,
)
from housetide.operators.relations import union_with_label
from housetide.plans.cleaning import (
    DEDUP_KEY,
    prepare_dedup_candidates,
    clean,
    survivors,
)
from housetide.plans.reports import (
    PRICE_METRICS,
    PRICE_REPORT_SCHEMA,
    REPORT_KEY,
    price_report,
)
from housetide.plans.star import MEMBER_COLUMNS, assemble_star
from housetide.schema import CLEANED_TYPES, FEED_COLUMNS, METRO, ONE_WEEK, to_ddl
from housetide.session import run_concurrently
from housetide.sources.lake import Lake
from housetide.sources.merge_table import MergeTable
from housetide.sources.scratch import materialize

log = logging.getLogger(__name__)

_MEMBER_SCHEMA = to_ddl(
    {name: CLEANED_TYPES[name] for name in MEMBER_COLUMNS} | {"facts": "bigint"}
)


class LiveReport:
    """Keeps a lake and its weekly price report in sync.

    A new row changes the report in up to three ways. It contributes to its own week. It may replace
    an existing duplicate assigned to another region. It may also add or remove a dimension row,
    which affects every week for a region name. To detect removals, the fact count of each
    dimension member is stored alongside the report.
    """

    def __init__(self, lake: Lake, states: DataFrame, location: str):
        self.lake = lake
        self.states = states
        self.report = MergeTable(
            lake.spark, f"{location}/report", PRICE_REPORT_SCHEMA, REPORT_KEY
        )
        self._members = MergeTable(
            lake.spark, f"{location}/members", _MEMBER_SCHEMA, MEMBER_COLUMNS
        )

    def rebuild(self) -> None:
        """Recompute and overwrite the report from the full lake."""
        feed = self.lake.read()
        lake_row_count = feed.count()
        member_groups = clean(feed, self.states, metrics=()).groupBy(*MEMBER_COLUMNS)
        self._members.replace(
            member_groups.agg(count("*").alias("facts")), batch=lake_row_count
        )
        self.report.replace(
            self._report_of(feed, self._members.read()), batch=lake_row_count
        )

    def apply(self, delivery: DataFrame) -> None:
        """Update the report with a delivery's new rows, then append them to the lake.

        The lake is append-only, so its row count serves as a version, and both tables record the
        version they reflect. If a failure or another writer has left them out of sync with the
        lake, they are rebuilt first.
        """
        with self.lake.writing():
            existing = self.lake.read()
            lake_row_count = existing.count()
            if not (
                self.report.has_applied(lake_row_count)
                and self._members.has_applied(lake_row_count)
            ):
                log.info(
                    "Rebuilding %s, which is out of step with the lake",
                    self.report.location,
                )
                self.rebuild()
            incoming = delivery.selectExpr(*FEED_COLUMNS)
            new_rows = materialize(
                find_new_rows_in_small_batch(
                    incoming, existing.filter(_build_period_filter(incoming))
                )
            )
            if new_row_count := new_rows.count():
                self._patch(existing, new_rows, lake_row_count + new_row_count)
                self.lake.append(new_rows)

    def _patch(
        self, existing: DataFrame, new_rows: DataFrame, total_row_count: int
    ) -> None:
        period_filter = _build_period_filter(new_rows)
        fact_deltas = materialize(
            self._turnover(existing.filter(period_filter), new_rows)
        )
        old_members = self._members.read()
        member_groups = old_members.unionByName(
            fact_deltas.select(*old_members.columns)
        ).groupBy(*MEMBER_COLUMNS)
        fact_counts = member_groups.agg(F.sum("facts").alias("facts"))
        self._members.replace(fact_counts.filter("facts > 0"), total_row_count)
        new_members = self._members.read()
        # Facts with a null region id are reported under a null name, regardless of region_name.
        members = union_with_label(
            {"before": old_members, "after": new_members}, "side"
        ).withColumn("shown_name", expr("IF(region_id IS NULL, NULL, region_name)"))
        affected = run_concurrently(
            self.lake.spark,
            {
                "weeks": partial(
                    _with_places, _find_affected_weeks(fact_deltas, members), members
                ),
                "names": partial(_with_places, _find_affected_names(members), members),
            },
        )
        weeks = affected["weeks"]
        names = affected["names"]

        feed = existing.unionByName(new_rows).withColumn(
            "place", extract_place_name("region_name")
        )
        updates = self._report_of(
            _filter_affected_rows(feed, "place", weeks, names, period_filter),
            new_members,
        )
        self.report.exchange(
            _filter_affected_rows(
                self.report.read(), "region_name", weeks, names, period_filter
            ),
            _filter_affected_rows(
                materialize(updates), "region_name", weeks, names, period_filter
            ),
            total_row_count,
        )

    def _turnover(self, existing: DataFrame, new_rows: DataFrame) -> DataFrame:
        """Return fact deltas per dedup key with new rows: -1 for the old survivor, +1 for the new."""
        new_candidates = prepare_dedup_candidates(
            new_rows, self.states, ["active_listings"]
        )
        prefilter_key = (
            "period_begin",
            "duration",
            extract_place_name("region_name"),
            "active_listings",
        )
        old_candidates = prepare_dedup_candidates(
            prefilter_by_key_hash(existing, new_rows, prefilter_key),
            self.states,
            ["active_listings"],
        )
        old_survivors = materialize(
            semi_join(survivors(old_candidates), new_candidates, DEDUP_KEY)
        )
        new_survivors = survivors(old_survivors.unionByName(new_candidates))
        return old_survivors.withColumn("facts", lit(-1)).unionByName(
            new_survivors.withColumn("facts", lit(1))
        )

    def _report_of(self, feed: DataFrame, members: DataFrame) -> DataFrame:
        return price_report(
            assemble_star(clean(feed, self.states, PRICE_METRICS), members)
        )


def _build_period_filter(rows: DataFrame) -> Column:
    """Build a predicate matching the period start dates in ``rows``.

    Distinct dates are few enough to collect to the driver. The predicate also includes their
    minimum and maximum, since only a range filter enables file skipping.
    """
    period_date = to_date("period_begin")
    dates = {row[0] for row in rows.select(period_date).distinct().collect()}
    sorted_dates = sorted(dates - {None})
    date_filter = (
        period_date.between(sorted_dates[0], sorted_dates[-1])
        & period_date.isin(sorted_dates)
        if sorted_dates
        else lit(False)
    )
    return date_filter | col("period_begin").isNull() if None in dates else date_filter


def _find_affected_weeks(fact_deltas: DataFrame, members: DataFrame) -> DataFrame:
    """Return the ``shown_name`` and ``period_begin`` of report rows that gain or lose a fact."""
    region_weeks = fact_deltas.filter(col("duration") == ONE_WEEK).select(
        "region_id", "period_begin"
    )
    names = members.select("region_id", "shown_name").distinct()
    return (
        null_safe_join(region_weeks.distinct(), names, ["region_id"])
        .drop("region_id")
        .distinct()
    )


def _find_affected_names(members: DataFrame) -> DataFrame:
    """Return each ``shown_name`` whose weeks must all be recomputed after a dimension change."""
    changed_types = _symmetric_difference(
        members.filter(col("region_type") == METRO), ["region_type_id"]
    )
    changed_names = _symmetric_difference(members, ["region_id", "shown_name"])
    changed_type_members = semi_join(members, changed_types, ["region_type_id"])
    return (
        changed_type_members.select("shown_name")
        .union(changed_names.select("shown_name"))
        .distinct()
    )


def _with_places(affected: DataFrame, members: DataFrame) -> DataFrame:
    """Materialize each affected name as ``region_name``, joined to every contributing ``place``."""
    region_ids = members.select("shown_name", "region_id").distinct()
    places = members.selectExpr("region_id", "region_name AS place").distinct()
    places_by_name = (
        null_safe_join(region_ids, places, ["region_id"]).drop("region_id").distinct()
    )
    affected_places = null_safe_join(affected, places_by_name, ["shown_name"])
    return materialize(affected_places.withColumnRenamed("shown_name", "region_name"))


def _symmetric_difference(members: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the values that exist before or after the delivery, but not both."""
    presence_flags = members.groupBy(*columns).agg(
        expr("any(side = 'before') AND any(side = 'after')").alias("on_both")
    )
    return presence_flags.filter("NOT on_both").select(*columns)


def _filter_affected_rows(
    rows: DataFrame,
    name: str,
    weeks: DataFrame,
    names: DataFrame,
    period_filter: Column,
) -> DataFrame:
    """Return rows matching ``weeks`` or ``names``; all ``weeks`` must satisfy ``period_filter``."""
    week_matches = semi_join(rows.filter(period_filter), weeks, [name, "period_begin"])
    return anti_join(week_matches, names, [name]).union(semi_join(rows, names, [name]))
