"""Revision and region history queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from housetide.history import regions, revisions
from housetide.series.weekly import weekly_prices
from housetide.sources.inputs import Inputs
from housetide.sources.scratch import new_run_folder, write_table


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that each delivery added, dropped or revised."""
    return revisions.find_changed_keys(Inputs(spark, data_dir).deliveries())


def missed_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored prices that are stale because ingest ignores the publisher's revisions."""
    inputs = Inputs(spark, data_dir)
    return revisions.find_stale_prices(inputs.lake(), inputs.deliveries())


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of each key's price and listings."""
    history = revisions.build_measure_versions(Inputs(spark, data_dir).deliveries())
    return write_table(history, new_run_folder(spark, "revision-history"))


def revision_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revision frequency and magnitude by age to show when prices stabilize."""
    return revisions.summarize_revisions_by_age(Inputs(spark, data_dir).deliveries())


def region_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the name history of each region id, with validity intervals."""
    history = regions.build_name_history(Inputs(spark, data_dir).lake())
    return write_table(history, new_run_folder(spark, "name-history"))


def region_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the region ids that refer to the same place across name and id changes."""
    return regions.build_identity_groups(Inputs(spark, data_dir).lake())


def linked_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one continuous weekly price series per place across successive region ids."""
    lake_rows = Inputs(spark, data_dir).lake()
    return regions.link_price_histories(
        weekly_prices(lake_rows), regions.build_identity_groups(lake_rows)
    )
