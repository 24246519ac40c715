"""Entry points that run each streaming job on the deliveries in an input directory."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from housetide.sources.deliveries import (
    get_earlier_deliveries,
    land_deliveries,
    get_latest_delivery,
    stream_deliveries,
)
from housetide.sources.inputs import Inputs
from housetide.sources.scratch import new_run_folder
from housetide.streaming import alerts, arrivals, current

StreamJob = Callable[[DataFrame, str], DataFrame]


def ingest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest deliveries into the lake and return the appended rows with their delivery times."""
    inputs = Inputs(spark, data_dir)
    return _replay_deliveries(
        inputs, partial(arrivals.load_arrivals, lake=inputs.growable_lake())
    )


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivery's new keys by lateness: on time, late or backfill."""
    inputs = Inputs(spark, data_dir)
    return _replay_deliveries(
        inputs, partial(arrivals.monitor_lateness, lake_rows=inputs.lake())
    )


def stream_latest_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price and listing count for each key."""
    return _replay_deliveries(Inputs(spark, data_dir), current.maintain_latest_figures)


def stream_cleaned_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned layer from all delivered rows."""
    inputs = Inputs(spark, data_dir)
    return _replay_deliveries(
        inputs, partial(current.maintain_cleaned, states=inputs.states())
    )


def stream_state_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly state aggregates from the latest delivery for each metro and week."""
    inputs = Inputs(spark, data_dir)
    return _replay_deliveries(
        inputs, partial(current.maintain_state_weeks, states=inputs.states())
    )


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each price revision of more than two percent."""
    return _replay_deliveries(Inputs(spark, data_dir), alerts.raise_revision_alerts)


def _replay_deliveries(inputs: Inputs, job: StreamJob) -> DataFrame:
    """Land the backlog and run the job, then land the latest delivery and resume the job."""
    run_dir = new_run_folder(inputs.spark, "stream")
    deliveries = inputs.deliveries()
    for increment_df in (
        get_earlier_deliveries(deliveries),
        get_latest_delivery(deliveries),
    ):
        land_deliveries(increment_df, f"{run_dir}/landing")
        result_df = job(
            stream_deliveries(inputs.spark, f"{run_dir}/landing"), f"{run_dir}/job"
        )
    return result_df
