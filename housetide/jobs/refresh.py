"""The weekly refresh: ingest a snapshot, publish the lake and rebuild every model."""

from typing import Literal

from pyspark.sql import DataFrame

from housetide.jobs.build import build
from housetide.jobs.ingest import load_snapshot
from housetide.jobs.publish import CONSOLIDATED_TABLE, publish
from housetide.sources.lake import Lake
from housetide.sources.warehouse import Warehouse

LAKE = "lake"


def refresh(
    snapshot_path: str,
    lake: Lake,
    warehouse: Warehouse,
    states_csv: str | None = None,
    match_null_keys: bool = True,
    stop_after: Literal["ingest", "publish", "build"] = "build",
) -> dict[str, DataFrame]:
    """Run the stages in order, stopping on failure, and return their outputs by name.

    The lake's write lock is held throughout, so runs cannot overlap. No state is kept outside the
    lake and the tables, so a run interrupted at any point can be retried by calling this again.
    """
    with lake.writing():
        load_snapshot(snapshot_path, lake, match_null_keys)
        outputs = {LAKE: lake.read()}
        if stop_after == "ingest":
            return outputs
        outputs[CONSOLIDATED_TABLE] = publish(lake, warehouse)
        if stop_after == "publish":
            return outputs
        return outputs | build(warehouse, states_csv)
