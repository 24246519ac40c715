import math
import random
from datetime import date, datetime, timezone
from decimal import Decimal
from hashlib import md5

from pyspark.sql.functions import col, explode, lit, struct

from housetide.functions import cells, dates, keys, names, numbers
from housetide.schema import DECIMAL_TYPE
from tests.support import feed, feed_row


def apply(spark, expression, inputs, data_type="string"):
    """Evaluate an expression with each input as column ``x`` and return the results in order."""
    df = spark.range(1).select(explode(lit(list(inputs)).cast(f"array<{data_type}>")))
    return [row[0] for row in df.toDF("x").select(expression).collect()]


def test_region_names_are_parsed_by_position(spark):
    expected = {
        "A, TX metro area": ("A", "TX"),
        "A,TX metro": ("A", "TX"),
        " A ,\N{NO-BREAK SPACE}TX": (" A ", "TX"),
        "A, DC-VA metro": ("A", "DC"),
        "A, Town of, AK": ("A", "To"),
        "A,T,X": ("A", "T"),
        "A,TEXAS": ("A", "TEX"),
        "A,": ("A", ""),
        "A": ("A", None),
        None: (None, None),
    }
    parsed = apply(
        spark, struct(names.extract_place_name("x"), names.state_code("x")), expected
    )
    assert parsed == list(expected.values())


def test_to_exact_decimal_rounds_shortest_repr_half_away_from_zero(spark):
    doubles = [0.1, 0.1234567895, -0.1234567895, 4e-10, 1e15, math.nan, math.inf]
    decimal_strings = ["0.1", "0.12345679", "-0.12345679", "0", "1e15"]
    expected = [*map(Decimal, decimal_strings), None, None]
    assert apply(spark, numbers.to_exact_decimal("x"), doubles, "double") == expected


def test_to_exact_decimal_uses_shortest_repr_for_large_doubles(spark):
    rng = random.Random(0)
    doubles = [2e23, -2e23, 1e23, 2.0**53 + 2]
    for digits in [*range(17)] * 30:
        doubles.append(float(f"{rng.uniform(1, 9):.{digits}f}e{rng.randint(15, 28)}"))
    expected = [Decimal(repr(double)) for double in doubles]
    assert apply(spark, numbers.to_exact_decimal("x"), doubles, "double") == expected


def test_to_exact_decimal_matches_cast_across_magnitudes_and_scales(spark):
    random_double_expr = "(rand(1) - 0.5) * pow(10, id % 20 - 10)"
    scale_expr = "pow(10, id div 20 % 12)"
    doubles_df = spark.range(200_000).selectExpr(
        f"rint({random_double_expr} * {scale_expr}) / {scale_expr} AS x"
    )
    assert doubles_df.filter(
        ~numbers.to_exact_decimal("x").eqNullSafe(col("x").cast(DECIMAL_TYPE))
    ).isEmpty()


def test_round_to_nine_places_matches_exact_decimal(spark):
    doubles = [
        0.1 + 0.2,
        1 / 3,
        0.1234567895,
        8388607.1234567891,
        1e12 / 7,
        -4e-10,
        math.nan,
    ]
    rounded = apply(spark, numbers.round_to_nine_places("x"), doubles, "double")
    decimals = apply(spark, numbers.to_exact_decimal("x"), doubles, "double")
    assert apply(spark, numbers.to_exact_decimal("x"), rounded, "double") == decimals
    assert rounded == [None if value is None else float(value) for value in decimals]


def test_percent_preserves_precision(spark):
    percentage = numbers.percent(numbers.to_exact_decimal("x"))
    assert apply(spark, percentage, [0.123456789], "double") == [Decimal("12.3456789")]


def test_decimal_mean_rounds_only_once(spark):
    totals_df = spark.sql(
        "SELECT CAST(0.00005 AS decimal(38,9)) AS total, 100001L AS count"
    )
    assert totals_df.select(numbers.decimal_mean("total", "count")).first()[0] == 0


def test_median_of_sorted(spark):
    arrays = [[1.0], [1.0, 2.0], [1.0, 2.0, 9.0], []]
    assert apply(spark, numbers.median_of_sorted("x"), arrays, "array<double>") == [
        1,
        1.5,
        2,
        None,
    ]


def test_fields_are_parsed_strictly(spark):
    cases_by_type = {
        "int": {"+7": 7, "12.0": None, "2147483648": None, "NA": None, "1,200": None},
        "double": {"-2.5E-2": -0.025, "7": 7.0, "5d": None, "$5": None, "4%": None},
        "timestamp_ntz": {
            "2024-02-29": datetime(2024, 2, 29),
            "2026-02-30": None,
            "2024": None,
        },
        "string": {"NA": "NA", " a ": " a ", "": None},
    }
    for data_type, expected in cases_by_type.items():
        assert apply(spark, cells.parse_field("x", data_type), expected) == list(
            expected.values()
        )


def test_to_utc_instant_ignores_session_timezone(spark):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 0, 250)
    df = feed(spark, [feed_row(last_updated=dst_gap_timestamp)])
    instants = df.select(dates.to_utc_instant("last_updated")).toArrow()[0].to_pylist()
    assert instants == [dst_gap_timestamp.replace(tzinfo=timezone.utc)]


def test_week_number_round_trips_to_monday(spark):
    timestamps = [
        datetime(1969, 12, 31),
        datetime(2024, 1, 7, 23, 59),
        datetime(2024, 1, 8),
    ]
    df = (
        feed(spark, [feed_row(period_begin=timestamp) for timestamp in timestamps])
        .withColumn("monday", dates.truncate_to_week("period_begin"))
        .withColumn("number", dates.week_number("monday"))
        .select(dates.week_number_to_monday("number"))
    )
    expected = [date(1969, 12, 29), date(2024, 1, 1), date(2024, 1, 8)]
    assert [row[0] for row in df.collect()] == expected


def test_surrogate_key_encodes_nulls_and_fractional_seconds(spark):
    row = feed_row(
        period_begin=datetime(2024, 1, 1, 0, 0, 0, 500_000), region_id=None, duration=""
    )
    key = keys.surrogate_key("period_begin", "duration", "region_id")
    expected = md5(
        f"2024-01-01 00:00:00.5--{keys.NULL_KEY_PLACEHOLDER}".encode()
    ).hexdigest()
    assert feed(spark, [row]).select(key).first()[0] == expected
