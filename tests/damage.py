"""Generate copies of the sample tables with the data quality issues the feed could contain.

All corruption is synthetic and exists only for testing.
"""

import math
import random
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from housetide.schema import FEED_TYPES
from tests.support import TABLES

_DOUBLE_COLUMNS = [name for name, dtype in FEED_TYPES.items() if dtype == "double"]
_EDGE_CASE_NUMBERS = [
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -7.5,
    0.1234567895,
    4e-10,
    1 / 3,
    None,
]
_EDGE_CASE_NAMES = [
    "",
    ",",
    "Nowhere",
    " Padded , BA metro area",
    "Tight,BA",
    "Hard,\N{NO-BREAK SPACE}BA metro area",
    "Wide,\N{IDEOGRAPHIC SPACE}JO",
    "Tabbed,\tJO",
    "Two, Town of, BA",
    "\N{HOUSE BUILDING} Home, BA",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}, BA",
    "Velmora Bay, JO metro area",
]
_EDGE_CASE_FIELDS = [
    "",
    "NA",
    '"NA"',
    '""',
    '"17"',
    "+17",
    "-0",
    "12.0",
    "1e3",
    "2.5E-2",
    "5d",
    "$5",
    "1,200",
    "4%",
    "2147483648",
    "9223372036854775808",
    "2026-02-30",
    "2025-01-06 25:00:00",
    "2025-01-06 10:11:12",
    "# note",
]


def write_corrupted_tables(source: Path, target: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    corruptors: dict[str, Callable[[list[dict], random.Random], list[dict]]] = {
        "market_lake": _corrupt_feed,
        "market_deliveries": _corrupt_feed,
        "snapshot_lines": _corrupt_lines,
        "state_lookup": _extend_states,
        "dashboard_filters": _extend_selections,
    }
    for name in TABLES:
        table = pq.read_table(source / f"{name}.parquet")
        rows = corruptors[name](table.to_pylist(), rng)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )


def write_empty_tables(source: Path, target: Path) -> None:
    for name in TABLES:
        schema = pq.read_schema(source / f"{name}.parquet")
        pq.write_table(schema.empty_table(), target / f"{name}.parquet")


def _corrupt_feed(rows: list[dict], chance: random.Random) -> list[dict]:
    """Corrupt a sample of rows, then append exact duplicates and near-duplicates."""
    for row in chance.sample(rows, len(rows) // 4):
        for column in chance.sample(_DOUBLE_COLUMNS, 5):
            row[column] = chance.choice(_EDGE_CASE_NUMBERS)
    rows_to_duplicate = chance.choices(rows, k=len(rows) // 4)
    return rows + [
        row | _random_mutation(row, rows, chance) for row in rows_to_duplicate
    ]


def _random_mutation(row: dict, rows: list[dict], chance: random.Random) -> dict:
    timestamp_col = chance.choice(["period_begin", "period_end", "last_updated"])
    shift = chance.choice(
        [timedelta(days=2), timedelta(days=-9), timedelta(seconds=9000.25)]
    )
    metric = chance.choice(_DOUBLE_COLUMNS)
    weighted_mutations = [
        ({}, 30),
        ({chance.choice(list(FEED_TYPES)): None}, 30),
        ({metric: chance.choice(_EDGE_CASE_NUMBERS)}, 20),
        (
            {metric: row[metric] and row[metric] + 1e-11, "median_days_on_market": 1.5},
            10,
        ),
        ({"median_sale_price": chance.choice([250_000.0, 1e6 / 3])}, 10),
        ({"active_listings": chance.choice([0, -3, 2_000_000])}, 5),
        ({timestamp_col: row[timestamp_col] and row[timestamp_col] + shift}, 10),
        ({"duration": chance.choice(["1 week", "4 Weeks", " 1 weeks", ""])}, 3),
        (
            {
                "region_name": chance.choice(_EDGE_CASE_NAMES),
                "region_id": chance.randrange(-3, 30),
            },
            4,
        ),
        ({"region_id": chance.choice(rows)["region_id"]}, 0.4),
        ({"region_type": "Metro", "region_type_id": chance.choice([1, 3])}, 1),
    ]
    mutations, weights = zip(*weighted_mutations)
    return chance.choices(mutations, weights)[0]


def _corrupt_lines(rows: list[dict], chance: random.Random) -> list[dict]:
    data_rows = [row for row in rows if row["line_no"] > 1]
    for row in chance.sample(data_rows, len(data_rows) // 3):
        fields = row["line_text"].split("\t")
        fields[chance.randrange(len(fields))] = chance.choice(_EDGE_CASE_FIELDS)
        row["line_text"] = "\t".join(fields)
    for row in chance.sample(data_rows, 12):
        row["line_text"] = chance.choice(
            [" \t ", "\t" * 39, row["line_text"] + "\t", "# end"]
        )
    line = data_rows[0]["line_text"]
    return rows + [
        {"file_name": "_no header/a=b.gz", "line_no": 2, "line_text": line},
        {"file_name": "blank header", "line_no": 1, "line_text": ""},
        {"file_name": "blank header", "line_no": 5, "line_text": line},
        {"file_name": "", "line_no": 1, "line_text": line},
    ]


def _extend_states(rows: list[dict], _chance: random.Random) -> list[dict]:
    edge_cases = [
        ("NA", 'The "Free", State', " Padded ", "back\\slash"),
        ("007", "Öster\nland", "", "null"),
        ("#1", rows[0]["state_name"], "1e3", "NULL"),
    ]
    known_codes = {row["state_code_id"] for row in rows}
    return rows + [
        dict(zip(rows[0], state)) for state in edge_cases if state[0] not in known_codes
    ]


def _extend_selections(rows: list[dict], _chance: random.Random) -> list[dict]:
    selections = [
        [None, None],
        ["", " Padded ", "Tight"],
        ["Velmora Bay", None],
        [None],
        [],
    ]
    return rows + [
        {"filter_id": -index, "region_names": names, "measure_name": "avg_homes_sold"}
        for index, names in enumerate(selections)
    ]
