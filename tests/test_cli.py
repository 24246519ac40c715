import pytest

from housetide.cli import main
from housetide.sources.merge_table import MergeTable
from tests.support import data_files, feed_row, values, write_snapshot


def test_pipeline_stages_run_individually(spark, tmp_path, states_csv):
    snapshot = write_snapshot(tmp_path / "week.gz", [feed_row(0, 1.0)] * 2)
    next_snapshot = write_snapshot(
        tmp_path / "next.gz", [feed_row(0, 9.0), feed_row(1, 2.0)]
    )
    landing_arg = f"--landing={tmp_path}/landing"
    lake_arg = f"--lake={tmp_path}/lake"
    compacted_path = f"{tmp_path}/compacted"
    warehouse_args = [f"--warehouse={tmp_path}/warehouse", "--database=command_line"]

    main(["ingest", lake_arg, f"--snapshot={snapshot}"])
    main(
        ["deliver", landing_arg, f"--snapshot={next_snapshot}", "--at=2024-01-17 23:59"]
    )
    main(["arrivals", lake_arg, landing_arg, f"--progress={tmp_path}/progress"])
    main(["compact", lake_arg, f"--target={compacted_path}"])
    main(["publish", f"--lake={compacted_path}", *warehouse_args])
    main(["build", f"--states={states_csv}", *warehouse_args])

    assert spark.table("command_line.consolidated").count() == 2
    report_df = spark.table("command_line.sale_price_weekly")
    assert values(report_df, "avg_median_sale_price") == [(1,), (2,)]


def test_validate_quarantines_invalid_rows(spark, tmp_path):
    snapshot = write_snapshot(
        tmp_path / "week.gz", [feed_row(), feed_row(region_id=None)]
    )
    output_args = [f"--quarantine={tmp_path}/faulty", f"--accepted={tmp_path}/sound"]
    main(["validate", f"--snapshot={snapshot}", *output_args])
    errors = values(spark.read.parquet(f"{tmp_path}/faulty"), "line_no", "fault")
    assert errors == [(3, "missing_key")]


def test_validate_rejects_existing_output_directory(spark, tmp_path):
    snapshot = write_snapshot(tmp_path / "week.gz", [feed_row()])
    output_args = [f"--quarantine={tmp_path}/faulty", f"--accepted={tmp_path}"]
    with pytest.raises(SystemExit, match="exists already"):
        main(["validate", f"--snapshot={snapshot}", *output_args])
    assert [path.name for path in tmp_path.iterdir()] == ["week.gz"]


def test_dashboard_reads_only_report_table(spark, tmp_path, capsys):
    rows = [
        feed_row(week, 10.0 * region_id + week, region_id=region_id, region_name=name)
        for region_id, name in enumerate(
            ["Alder, OH", "Birch, OH", "Cedar, OH", "Alder, UT"]
        )
        for week in range(4)
    ]
    snapshot = write_snapshot(tmp_path / "week.gz", rows)
    warehouse_args = [f"--warehouse={tmp_path}/warehouse", "--database=dashboard"]
    main(
        [
            "refresh",
            f"--snapshot={snapshot}",
            f"--lake={tmp_path}/lake",
            *warehouse_args,
        ]
    )
    for file in data_files(tmp_path):
        if "sale_price_weekly" not in file.parts:
            file.write_text("corrupted on purpose, so that opening it fails")

    filter_args = ["--state=Ohio", "--metro=Alder", "--metro=Birch", "--top=1"]
    date_args = ["--since=2024-01-08", "--until=2024-01-15"]
    main(
        [
            "dashboard",
            *warehouse_args,
            *filter_args,
            *date_args,
            f"--output={tmp_path}/views",
        ]
    )
    trends_df = spark.read.parquet(f"{tmp_path}/views/metro_trends")
    expected_prices = [("Alder", 1), ("Alder", 2), ("Birch", 11), ("Birch", 12)]
    assert values(trends_df, "region_name", "avg_median_sale_price") == expected_prices
    top_metros = values(spark.read.parquet(f"{tmp_path}/views/top_metros"))
    assert ("avg_median_sale_price", 1, "Ohio", "Birch", 11.5) in top_metros
    main(["dashboard", *warehouse_args])
    assert "Utah" in capsys.readouterr().out


def test_fold_command_prints_obsolete_directories(spark, tmp_path, capsys):
    MergeTable(spark, str(tmp_path), "id long", ["id"]).replace(spark.range(3))
    (obsolete_dir,) = tmp_path.glob("data/*")
    main(["fold", f"--location={tmp_path}"])
    assert capsys.readouterr().out == f"file:{obsolete_dir}\n"


def test_named_query_is_listed_and_writes_output(
    spark, tmp_path, sample_tables, capsys
):
    main(["list"])
    assert "series_gaps" in capsys.readouterr().out
    main(
        [
            "query",
            "series_gaps",
            f"--data-dir={sample_tables}",
            f"--output={tmp_path}/gaps",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/gaps").count() > 0
