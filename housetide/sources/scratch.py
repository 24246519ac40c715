"""Scratch folders on storage shared across the cluster."""

import logging
import tempfile
from collections.abc import Mapping
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from housetide.sources.storage import Storage

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder for output that outlives the application."""
    location = f"{_get_app_folder(spark)}/{prefix}-{uuid4().hex}"
    log.info("Writing to %s", location)
    return location


def materialize(rows: DataFrame, options: Mapping[str, int] | None = None) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they are computed only once.

    This truncates the lineage in a way that survives executor loss. It also gives the planner the
    actual data size, so it broadcasts the result only if it is under the session's threshold. The
    files are deleted when the application exits.
    """
    folder = _get_app_folder(rows.sparkSession)
    scratch = Storage(rows.sparkSession, folder).new_path(f"{folder}/rows-")
    materialized = write_table(rows, scratch.path, options)
    scratch.discard_on_exit()
    return materialized


def write_table(
    rows: DataFrame, location: str, options: Mapping[str, int] | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet and read them back. ``location`` must not already exist."""
    rows.write.options(**options or {}).parquet(location, mode="errorifexists")
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def _get_app_folder(spark: SparkSession) -> str:
    return f"{_get_shared_folder(spark).rstrip('/')}/housetide"


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] == "local":
        return _get_local_temp_folder()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="housetide-")
