"""Tests for the dashboard panels, using a warehouse that contains only a small price report."""

import pytest

from housetide.cli import main
from housetide.dashboard.panels import RANK_MEASURES, build_ad_hoc_panels
from housetide.plans.marts import PRICE_REPORT
from housetide.sources.inputs import SELECTION_SCHEMA
from housetide.sources.scratch import materialize
from housetide.sources.warehouse import Warehouse
from tests.support import feed_row, monday, build_weekly_report, values

PRICES = {
    "Alder, TX": [1.0, 2.0, 3.0],
    "Alder, CA": [1.99999],
    "Birch, CA": [1.0, 1.0],
    "Cedar, ZZ": [9.0],
    "Dogwood, WA": [None],
}


@pytest.fixture(scope="module")
def warehouse(spark, states):
    rows = [
        feed_row(week, price, region_id=region_id, region_name=name)
        for region_id, (name, series) in enumerate(PRICES.items())
        for week, price in enumerate(series)
    ]
    temp_warehouse = Warehouse.for_one_run(spark)
    temp_warehouse.replace(PRICE_REPORT, build_weekly_report(spark, states, rows))
    return temp_warehouse


@pytest.fixture(scope="module")
def everything(warehouse):
    return materialize(build_ad_hoc_panels(warehouse))


def test_metro_ranks_tie_at_four_decimals_and_null_means_are_unranked(everything):
    metros_df = everything.filter("panel = 'metros'")
    assert values(
        metros_df, "price_rank", "region_name", "state_name", "listings_rank"
    ) == [
        (None, "Dogwood", "Washington", 1),
        (1, "Cedar", None, 1),
        (2, "Alder", "California", 1),
        (2, "Alder", "Texas", 1),
        (4, "Birch", "California", 1),
    ]


def test_unknown_states_and_trend_rows_are_not_ranked(everything):
    state_ranks = values(
        everything.filter("panel = 'states'"), "price_rank", "state_name"
    )
    assert state_ranks == [(None, "Washington"), (1, "Texas"), (2, "California")]
    assert (
        values(everything.filter("panel = 'trend'"), *RANK_MEASURES)
        == [(None,) * 5] * 8
    )


def test_saved_and_ad_hoc_filters_produce_same_panels(spark, warehouse, tmp_path):
    saved_filters = [
        (1, ["Texas"], ["Alder"], monday(1), None, None),
        (2, None, None, monday(2), monday(0), None),
    ]
    spark.createDataFrame(saved_filters, SELECTION_SCHEMA).write.parquet(
        f"{tmp_path}/saved"
    )
    command = [
        "panels",
        f"--warehouse={warehouse.location}",
        f"--database={warehouse.database}",
    ]
    filter_args = ["--state=Texas", "--metro=Alder", f"--since={monday(1)}"]
    main([*command, f"--saved={tmp_path}/saved", f"--output={tmp_path}/all"])
    main([*command, *filter_args, f"--output={tmp_path}/one"])

    saved_df, ad_hoc_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("all", "one")
    )
    assert values(saved_df.drop("filter_id")) == values(ad_hoc_df.drop("filter_id"))
    expected_means = [("metros", 2.5), ("states", 2.5), ("trend", 2), ("trend", 3)]
    assert values(ad_hoc_df, "panel", "avg_median_sale_price") == expected_means
    with pytest.raises(SystemExit, match="either"):
        main([*command, *filter_args, f"--saved={tmp_path}/saved"])
