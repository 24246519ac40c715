"""Tests for the data models, using a small feed with hand-computed expected results."""

import math
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException

from housetide.catalog import get_named_queries
from housetide.plans import marts, queries
from housetide.plans.cleaning import clean
from housetide.plans.reports import peak_report, price_report
from housetide.plans.staging import stage
from housetide.plans.star import build_star_from_feed
from housetide.sources.inputs import Inputs
from tests.support import assert_same_rows, feed, feed_row, values

LATER_TIMESTAMP = datetime(2024, 1, 17)


def row(region_name, region_id, listings, price, price_drop_share, **overrides):
    return feed_row(
        price=price,
        region_name=region_name,
        region_id=region_id,
        active_listings=listings,
        percent_active_listings_with_price_drops=price_drop_share,
        **overrides,
    )


EDGE_CASES = [
    row("Alder, TX metro area", 10, 100, 300_000, 0.2),
    row(
        "Alder, TX metro area",
        10,
        100,
        310_000,
        0.123456789,
        last_updated=LATER_TIMESTAMP,
    ),
    row("Alder, TX metro area", 11, 50, 200_000, 0.1),
    row("Birch, PR metro area", 12, 20, None, None),
    row("All Areas", 13, 999, 400_000, 0.1),
    row("Cedar, CA metro area", 14, None, 900_000, 0.1),
    row(
        "Dale County, TX", 15, 30, 150_000, 0.1, region_type="county", region_type_id=2
    ),
    row("Alder, TX metro area", 10, 120, 305_000, 0.25, duration="4 weeks"),
    row("Alder, TX metro area", 10, 130, 320_000, 0.3, duration="12 weeks"),
    row("Elm, DC-VA metro area", 16, 70, 550_000, 0.05),
    row("Fir, WA metro area", None, 40, 450_000, 0.02),
]


@pytest.fixture(scope="module")
def star(spark, states):
    return build_star_from_feed(feed(spark, EDGE_CASES), states)


def test_star_schema_row_counts(star):
    assert [table.count() for table in star] == [8, 6, 2, 4]


def test_windows_with_same_start_share_unique_id(star):
    assert star.fact.select("unique_id").distinct().count() == 6


def test_price_report(star):
    columns = ["state_name", "region_name", "count_regions", "avg_median_sale_price"]
    columns += ["avg_active_listings", "avg_active_listings_with_price_drops"]
    assert values(price_report(star), *columns) == [
        (None, "Birch", 1, None, 20, None),
        ("District of Columbia", "Elm", 1, 550_000, 70, 5),
        ("Texas", "Alder", 2, 255_000, 75, 11.1728395),
        ("Washington", None, 1, 450_000, 40, 2),
    ]


def test_peak_report_sorts_by_price_descending_with_nulls_last(star):
    report_df = marts.sort_table("report_weekly", peak_report(star, "1 weeks"))
    assert [
        (r.region_name, r.max_active_listings_with_price_drops)
        for r in report_df.collect()
    ] == [
        ("Elm", 5),
        (None, 2),
        ("Alder", Decimal("12.3456789")),
        ("Birch", None),
    ]


@pytest.mark.parametrize(
    ("duration", "price"), [("4 weeks", 305_000), ("12 weeks", 320_000)]
)
def test_multi_week_reports_filter_by_duration(star, duration, price):
    assert values(peak_report(star, duration), "max_median_sale_price") == [(price,)]


def test_renamed_region_reports_all_weeks_under_both_names(spark, states):
    df = feed(spark, [feed_row(0), feed_row(1, region_name="Alderwood, TX metro area")])
    report_df = price_report(build_star_from_feed(df, states))
    assert values(report_df, "region_name") == [("Alder",)] * 2 + [("Alderwood",)] * 2


def test_deduplication_ranks_by_decimal_values_not_doubles(spark, states):
    duplicates = [
        feed_row(price=2.0, adjusted_average_new_listings=0.1),
        feed_row(price=1.0, adjusted_average_new_listings=0.1 + 1e-12),
        feed_row(price=0.0, adjusted_average_new_listings=-math.inf),
    ]
    assert values(clean(feed(spark, duplicates), states), "median_sale_price") == [(1,)]


def test_cleaning_metric_subset_matches_full_clean_after_repartition(
    spark, damaged_tables
):
    inputs = Inputs(spark, str(damaged_tables))
    subset_df = clean(
        inputs.lake().repartition(5), inputs.states(), ["median_sale_price"]
    )
    full_df = clean(inputs.lake(), inputs.states()).select(subset_df.columns)
    assert_same_rows(subset_df.toArrow(), full_df.toArrow())


def test_staging_raises_on_decimal_overflow(spark):
    with pytest.raises(ArithmeticException):
        stage(feed(spark, [feed_row(price=1e30)])).collect()


def test_stored_price_report_is_sorted_newest_first(spark, damaged_tables):
    report_df = queries.sale_price_weekly(spark, str(damaged_tables))
    weeks = [row.period_begin for row in report_df.collect()]
    assert weeks[-1] is None
    assert weeks == sorted(weeks, key=lambda week: week or datetime.min, reverse=True)


@pytest.mark.parametrize(
    "name, order",
    [
        ("dim_region", ["region_name", "region_id"]),
        ("sort_dimension", ["region_name", "region_id"]),
        ("dim_region_type", ["region_type", "region_type_id"]),
        ("dim_state", ["state_code"]),
    ],
)
def test_dimension_is_sorted_by_label_with_nulls_first(
    spark, damaged_tables, name, order
):
    dimension_df = get_named_queries()[name](spark, str(damaged_tables))
    sort_keys = [
        tuple(row[column] for column in order) for row in dimension_df.collect()
    ]
    assert len(sort_keys) > 2 and sort_keys == values(dimension_df, *order)
