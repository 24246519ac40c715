"""Small test corpora with edge-case rows."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that collide with the operators' temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "item",
    "cell",
    "offset",
    "key",
    "copy",
    "label",
    "ends",
    "x",
    "a.b",
)
# Make Spark plan a few thousand rows as it would a large table.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


def prose(seed: int, words: int = 60, letters: str = "aeinorst") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 4))) for _ in range(words)
    )


LONG_TEXT = prose(0, 60_000)
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "web", 0),
    (3, " \t\r\n", "en", "web", 4),
    (None, prose(1), "en", "web", None),
    (None, prose(2), None, None, 5),
    (4, prose(3), "en", "books", 1),
    (4, prose(3), "en", "books", 1),
    (4, prose(4), "en", "books", 1),
    (5, "Ünï 😀 çödé\xa0ß \x00", "de", "Ünï", 14),
    (-(2**63), "one", "en", "web", 3),
    (2**63 - 1, LONG_TEXT, "en", "web", len(LONG_TEXT)),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame, padding missing trailing columns with nulls."""
    return spark.createDataFrame(
        [(*row, None, None, None)[:5] for row in rows], SCHEMA
    ).coalesce(3)


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return with_conflicting_columns(documents(spark, enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def preserves_conflicting_columns(rows: Iterable) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def evaluate_per_text(spark: SparkSession, texts: Iterable[str | None], expr) -> list:
    """Evaluate a column expression over ``text`` and return the results in input order."""
    return [
        row[1]
        for row in sorted(
            make_numbered_documents(spark, texts).select("doc_id", expr).collect()
        )
    ]
