"""Helpers for building small test inputs and comparing results."""

import gzip
import io
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from housetide.definitions import get_sql_definition
from housetide.plans.reports import PRICE_METRICS, price_report
from housetide.plans.star import build_star_from_feed
from housetide.schema import FEED_TYPES, WEEKS_IN_DURATION
from housetide.sources.lake import Lake
from housetide.sources.scratch import materialize

TABLES = (
    "market_lake",
    "market_deliveries",
    "snapshot_lines",
    "state_lookup",
    "dashboard_filters",
)

_ARROW_TYPES = {
    "timestamp_ntz": pa.timestamp("us"),
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
}
FEED_SCHEMA = pa.schema(
    [(name, _ARROW_TYPES[data_type]) for name, data_type in FEED_TYPES.items()]
)
DELIVERY_SCHEMA = FEED_SCHEMA.insert(0, pa.field("delivered_at", pa.timestamp("us")))

FIRST_MONDAY = datetime(2024, 1, 1)


def monday(week: int) -> date:
    return (FIRST_MONDAY + timedelta(weeks=week)).date()


def delivery_time(delivery_index: int) -> datetime:
    return datetime(2024, 6, 5, 23, 59) + timedelta(weeks=delivery_index)


def feed_row(week: int = 0, price: float | None = 300_000.0, **values: object) -> dict:
    """Return a valid feed row for the fictional metro Alder, with optional column overrides."""
    begin = FIRST_MONDAY + timedelta(weeks=week)
    end = begin + timedelta(
        weeks=WEEKS_IN_DURATION.get(values.get("duration"), 1), days=-1
    )
    return {
        "period_begin": begin,
        "period_end": end,
        "region_type": "metro",
        "region_type_id": 1,
        "region_name": "Alder, TX metro area",
        "region_id": 10,
        "duration": "1 weeks",
        "active_listings": 100,
        "median_sale_price": price,
        "last_updated": end + timedelta(days=3),
    } | values


def delivered(
    delivery_index: int, week: int = 0, price: float | None = 1.0, **values: object
) -> dict:
    """Return a ``feed_row`` with ``delivered_at`` set to the time of the given weekly delivery."""
    return feed_row(week, price, delivered_at=delivery_time(delivery_index), **values)


def feed(
    spark: SparkSession, rows: Iterable[Mapping], schema: pa.Schema = FEED_SCHEMA
) -> DataFrame:
    """Create a feed DataFrame from rows, filling missing columns with null."""
    spark_types = {arrow_type: name for name, arrow_type in _ARROW_TYPES.items()}
    spark_schema = ", ".join(
        f"{field.name} {spark_types[field.type]}" for field in schema
    )
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), schema), spark_schema)


def deliveries(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return feed(spark, rows, DELIVERY_SCHEMA)


def build_weekly_report(
    spark: SparkSession, states: DataFrame, rows: Iterable[Mapping]
) -> DataFrame:
    """Build and materialize the weekly price report from the given feed rows."""
    return materialize(
        price_report(build_star_from_feed(feed(spark, rows), states, PRICE_METRICS))
    )


def create_lake(spark: SparkSession, folder: Path, rows: Iterable[Mapping]) -> Lake:
    feed(spark, rows).write.parquet(str(folder / "lake"))
    return Lake(spark, str(folder / "lake"))


def snapshot_line(row: Mapping) -> str:
    return "\t".join(
        "" if row.get(name) is None else str(row[name]) for name in FEED_TYPES
    )


def write_snapshot(path: Path, rows: Iterable[Mapping]) -> str:
    lines = ["\t".join(FEED_TYPES).upper(), *map(snapshot_line, rows)]
    path.write_bytes(gzip.compress("\n".join(lines).encode()))
    return str(path)


class SimulatedCrash(Exception):
    """Raised to simulate abrupt process termination."""


def crash_on_call(
    target_class: type, method_name: str, after: int = 0
) -> AbstractContextManager:
    """Patch a method to run normally ``after`` times, then raise ``SimulatedCrash`` instead."""
    original = getattr(target_class, method_name)
    call_counter = count()

    def wrapper(*args: object, **kwargs: object) -> object:
        if next(call_counter) >= after:
            raise SimulatedCrash
        return original(*args, **kwargs)

    return patch.object(target_class, method_name, wrapper)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def in_many_parts(rows: DataFrame, folder: Path) -> Iterator[DataFrame]:
    """Yield the rows read back from four Parquet files, with AQE partition coalescing disabled."""
    rows.repartition(4).write.parquet(str(folder / "parts"))
    with settings(
        rows.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield rows.sparkSession.read.parquet(str(folder / "parts"))


def executed_plan(rows: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    rows.toArrow()
    with redirect_stdout(io.StringIO()) as stdout:
        rows.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    return sorted(map(tuple, rows.select(*columns or "*").collect()), key=_sort_key)


def data_files(folder: Path | str) -> dict[Path, int]:
    """Map each Parquet file under a directory to its mtime, skipping paths hidden from readers."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*.parquet")
        if not any(part.startswith("_") for part in path.relative_to(folder).parts)
    }


def run_sql_definition(
    query_name: str, data_dir: Path | str, tables: Iterable[str] = TABLES
) -> pa.Table:
    """Run a query's SQL definition in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in tables:
            source = (
                f"read_parquet('{data_dir}/{table}.parquet', hive_partitioning = false)"
            )
            conn.execute(f"CREATE VIEW {table} AS FROM {source}")
        return pa.table(conn.sql(get_sql_definition(query_name)))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and small floating-point errors."""
    actual = _strip_timezones(actual)
    expected = _strip_timezones(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _strip_timezones(table: pa.Table) -> pa.Table:
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sorted_rows(table: pa.Table) -> Iterable[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return zip(*(column.to_pylist() for column in sorted_table.columns))


def _sort_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return got == wanted
