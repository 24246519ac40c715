"""I/O and parsing for the publisher's snapshot: gzipped TSV files with one header line each."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    substring_index,
)

from housetide.functions.cells import split_tsv_line, is_blank, parse_field
from housetide.schema import FEED_COLUMNS, FEED_TYPES, LAKE_KEY
from housetide.sources.scratch import materialize

log = logging.getLogger(__name__)

_HEADER_PATTERN = (
    "(?i)^" + "\t".join(f'({name}|"{name}")' for name in FEED_COLUMNS) + r"\z"
)
# Small row groups let multiple tasks read one file in parallel.
_SPLITTABLE_WRITE_OPTIONS = {"parquet.block.size": 8 * 2**20}
# Over-partition so that two large files rarely hash to the same partition.
_TASKS_PER_CORE = 4


class Snapshot(NamedTuple):
    """Raw ``lines`` (``file_name``, ``line_no``, ``line_text``) and the number of data rows."""

    lines: DataFrame
    row_count: int

    def data_lines(self) -> DataFrame:
        """Return ``line_text``, excluding each file's header line and any blank lines."""
        return self.lines.filter((col("line_no") > 1) & ~is_blank("line_text")).select(
            "line_text"
        )

    def rows(self) -> DataFrame:
        """Parse the data lines into the feed schema."""
        return parse_feed_rows(self.data_lines())


def read_snapshot(spark: SparkSession, location: str) -> Snapshot:
    """Read a file or folder, log its row count, and warn about unexpected headers.

    Gzip is not splittable, and the publisher may put all history in one file. The task reading it
    therefore only decompresses the lines, once, into a splittable format for parallel parsing.
    """
    raw_lines = materialize(
        _read_text_lines(spark, location), _SPLITTABLE_WRITE_OPTIONS
    )
    # Positions are consecutive within a split, so a per-split offset converts them to line numbers.
    running_total = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("first_byte")
    )
    offset = col("origin") - (running_total - col("lines")) - 1
    split_stats = materialize(
        _summarise_file_splits(raw_lines).withColumn("origin", offset)
    )

    has_bad_header = "first_byte = 0 AND NOT starts_with_header"
    row_count, bad_headers, example_file = split_stats.selectExpr(
        "nvl(sum(filled_lines), 0) - count_if(first_byte = 0 AND starts_filled)",
        f"count_if({has_bad_header})",
        f"min(file_name) FILTER (WHERE {has_bad_header})",
    ).first()
    if bad_headers:
        log.warning(
            "%d headers differ from the feed's columns, as in %s",
            bad_headers,
            example_file,
        )
    log.info("Read %d rows from %s", row_count, location)

    lines = raw_lines.join(split_stats, ["file_name", "first_byte"]).selectExpr(
        "file_name", "position - origin AS line_no", "line_text"
    )
    return Snapshot(lines, row_count)


def with_lake_key(lines: DataFrame) -> DataFrame:
    """Add the lake key columns parsed from ``line_text``, without splitting the trailing fields."""
    prefix_field_count = 1 + max(map(FEED_COLUMNS.index, LAKE_KEY))
    line_prefix = substring_index("line_text", "\t", prefix_field_count)
    return _parse_columns(lines, line_prefix, LAKE_KEY).drop("cells")


def parse_feed_rows(lines: DataFrame) -> DataFrame:
    """Parse each ``line_text`` into a feed row."""
    return with_parsed_columns(lines).selectExpr(*FEED_COLUMNS)


def with_parsed_columns(lines: DataFrame) -> DataFrame:
    """Add the raw ``cells`` array and the feed columns parsed from it by position.

    Fields that are missing or invalid for their column's type become null.
    """
    return _parse_columns(lines, col("line_text"), FEED_COLUMNS)


def raw_field_sql(column: str) -> str:
    """Return a SQL expression that extracts a feed column's raw text from ``cells``."""
    return f"get(cells, {FEED_COLUMNS.index(column)})"


def is_feed_header(line_col: str) -> Column:
    """Check whether a line lists the feed columns in order, ignoring case and optional quotes."""
    return col(line_col).rlike(_HEADER_PATTERN)


def land_snapshot(lines: DataFrame, location: str) -> None:
    """Write downloaded lines as one gzip file per source file name, preserving line order.

    A file missing line 1 gets an empty one, so its first data row is not mistaken for the header.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    is_header = col("line_no") == 1
    headers = (
        lines.select("file_name")
        .distinct()
        .join(lines.filter(is_header), "file_name", "left")
        .select("file_name", coalesce("line_text", lit("")).alias("line_text"))
    )
    (
        lines.filter(~is_header)
        .unionByName(headers, allowMissingColumns=True)
        .repartition(_TASKS_PER_CORE * cores, "file_name")
        .sortWithinPartitions("file_name", asc_nulls_first("line_no"))
        .select("file_name", "line_text")
        .write.option("maxRecordsPerFile", 0)
        .option("zlib.compress.level", "BEST_SPEED")
        .partitionBy("file_name")
        .text(location, compression="gzip")
    )


def _parse_columns(lines: DataFrame, text: Column, columns: Sequence[str]) -> DataFrame:
    return lines.withColumn("cells", split_tsv_line(text)).withColumns(
        {name: parse_field(raw_field_sql(name), FEED_TYPES[name]) for name in columns}
    )


def _read_text_lines(spark: SparkSession, location: str) -> DataFrame:
    return (
        spark.read.options(recursiveFileLookup=True, ignoreCorruptFiles=False)
        .text(location)
        .selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS first_byte",
            "monotonically_increasing_id() AS position",
            "value AS line_text",
        )
    )


def _summarise_file_splits(lines: DataFrame) -> DataFrame:
    """Aggregate line statistics per input split: a whole file, or part of an uncompressed one."""
    is_non_blank = ~is_blank("line_text")
    return lines.groupBy("file_name", "first_byte").agg(
        F.min("position").alias("origin"),
        count("*").alias("lines"),
        count_if(is_non_blank).alias("filled_lines"),
        min_by(is_non_blank, "position").alias("starts_filled"),
        min_by(is_feed_header("line_text"), "position").alias("starts_with_header"),
    )
