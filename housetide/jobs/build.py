"""The model job: build two views and eight tables from the consolidated table."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from housetide.jobs.publish import CONSOLIDATED_TABLE
from housetide.plans import marts
from housetide.plans.cleaning import clean
from housetide.plans.staging import stage
from housetide.plans.star import LABEL_COLUMNS, StarSchema, with_fact_id
from housetide.session import run_concurrently
from housetide.sources.seed import default_states, read_states
from housetide.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Relations = dict[str, DataFrame]


def load_states(states_csv: str | None, warehouse: Warehouse) -> DataFrame:
    """Overwrite the state lookup table from a CSV file, defaulting to the US states."""
    spark = warehouse.spark
    states = read_states(spark, states_csv) if states_csv else default_states(spark)
    return warehouse.replace(marts.STATE_LOOKUP, states)


def register_views(feed: DataFrame, states: DataFrame) -> Relations:
    """Register the staged and cleaned layers as temporary views."""
    views = {marts.STAGED_VIEW: stage(feed), marts.CLEANED_VIEW: clean(feed, states)}
    return {name: marts.register_temp_view(name, df) for name, df in views.items()}


def build(
    warehouse: Warehouse,
    states_csv: str | None = None,
    source_table: str = CONSOLIDATED_TABLE,
) -> Relations:
    """Rebuild all models from ``source_table`` and return them by name.

    Rows are cleaned and written once. The fact table's files retain the label columns, which
    compress well, and the cleaned view and dimensions read them from those files. Models in the
    same layer are written concurrently, and a failure raises before the next layer starts.
    """
    feed = warehouse.table(source_table)
    states = load_states(states_csv, warehouse)
    labelled_facts = with_fact_id(clean(feed, states))
    fact = warehouse.replace(marts.FACT, labelled_facts, unlisted=LABEL_COLUMNS)
    stored_facts = warehouse.spark.read.schema(labelled_facts.schema).parquet(
        warehouse.folder(marts.FACT)
    )
    models = {
        marts.STATE_LOOKUP: states,
        marts.STAGED_VIEW: marts.register_temp_view(marts.STAGED_VIEW, stage(feed)),
        marts.CLEANED_VIEW: marts.register_temp_view(
            marts.CLEANED_VIEW, stored_facts.drop("unique_id")
        ),
        marts.FACT: fact,
    }
    models |= _write_tables(
        warehouse,
        {name: builder(stored_facts) for name, builder in marts.DIMENSIONS.items()},
    )

    star = StarSchema(
        fact=models[marts.FACT],
        regions=models["dim_region"],
        region_types=models["dim_region_type"],
        states=models["dim_state"],
    )
    models |= _write_tables(
        warehouse, {table: builder(star) for table, builder in marts.REPORTS.items()}
    )
    log.info("Built %d models in %s", len(models), warehouse.location)
    return models


def _write_tables(warehouse: Warehouse, tables: Relations) -> Relations:
    write_tasks = {
        table: partial(warehouse.replace, table, marts.sort_table(table, df))
        for table, df in tables.items()
    }
    return run_concurrently(warehouse.spark, write_tasks)
