"""Individual batch job reads and writes, exposed as queries for testing new storage backends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from housetide.jobs.build import register_views
from housetide.jobs.ingest import find_new_rows
from housetide.jobs.publish import CONSOLIDATED_TABLE
from housetide.operators.relations import count_rows_by_relation
from housetide.plans import marts
from housetide.plans.staging import stage
from housetide.sources.deliveries import get_latest_delivery
from housetide.sources.inputs import Inputs
from housetide.sources.lake import Lake
from housetide.sources.scratch import new_run_folder
from housetide.sources.sizing import estimate_file_count
from housetide.sources.warehouse import Warehouse


def scan_lake_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake with the declared schema, as the ingest job does."""
    return Inputs(spark, data_dir).growable_lake().read()


def scan_lake_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake with the schema inferred from its files, as the publish job does."""
    return Inputs(spark, data_dir).growable_lake().read_as_stored()


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake through a registered table, as the model job does."""
    warehouse = Warehouse.for_one_run(spark)
    warehouse.register(
        CONSOLIDATED_TABLE, Inputs(spark, data_dir).location("market_lake")
    )
    return warehouse.table(CONSOLIDATED_TABLE)


def anti_join_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered rows whose key is not in the lake, without writing anything."""
    inputs = Inputs(spark, data_dir)
    return find_new_rows(inputs.deliveries(), inputs.lake())


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all delivered rows and those that are new to the lake."""
    deliveries = Inputs(spark, data_dir).deliveries()
    return count_rows_by_relation(
        {"delivered": deliveries, "new": anti_join_new_rows(spark, data_dir)}
    )


def append_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the latest delivery's new rows and return the updated lake."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.growable_lake()
    _append_new(lake, get_latest_delivery(inputs.deliveries()).drop("delivered_at"))
    return lake.read()


def skip_empty_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file and row counts after reloading the lake's own rows, which must be a no-op."""
    lake = Inputs(spark, data_dir).growable_lake()
    _append_new(lake, lake.read())
    return _summarize_files(lake)


def repartition_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lake's rows as a single append and summarize their distribution across files."""
    lake_rows = Inputs(spark, data_dir).lake()
    lake = Lake(spark, new_run_folder(spark, "lake"))
    with lake.writing():
        lake.append(lake_rows.repartition(estimate_file_count(lake_rows.count())))
    return _summarize_files(lake)


def materialize_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the staged and cleaned layers as views and count the rows of each."""
    inputs = Inputs(spark, data_dir)
    return count_rows_by_relation(register_views(inputs.lake(), inputs.states()))


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the staged layer as a table instead of a view."""
    staged = stage(Inputs(spark, data_dir).lake())
    return Warehouse.for_one_run(spark).replace(marts.STAGED_VIEW, staged)


def _append_new(lake: Lake, incoming: DataFrame) -> None:
    with lake.writing():
        lake.append(find_new_rows(incoming, lake.read()).hint("rebalance"))


def _summarize_files(lake: Lake) -> DataFrame:
    return (
        lake.read()
        .groupBy("_metadata.file_path")
        .agg(count("*").alias("rows"))
        .selectExpr(
            "count(*) AS file_count",
            "coalesce(sum(rows), 0) AS row_count",
            "min(rows) AS fewest_rows",
            "max(rows) AS most_rows",
        )
    )
