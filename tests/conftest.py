import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from housetide.session import start_session
from housetide.sources.seed import read_states
from tests.damage import write_corrupted_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session in a time zone with daylight saving to expose time zone dependencies."""
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def damaged_tables(
    sample_tables: Path, tmp_path_factory: pytest.TempPathFactory
) -> Path:
    data_dir = tmp_path_factory.mktemp("damaged")
    write_corrupted_tables(sample_tables, data_dir)
    return data_dir


@pytest.fixture(scope="session")
def empty_tables(sample_tables: Path, tmp_path_factory: pytest.TempPathFactory) -> Path:
    data_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(sample_tables, data_dir)
    return data_dir


@pytest.fixture(scope="session")
def states_csv(tmp_path_factory: pytest.TempPathFactory) -> str:
    path = tmp_path_factory.mktemp("seed") / "states.csv"
    path.write_text(
        "state_code_id,state_name,region,division\n"
        "CA,California,West,Pacific\n"
        "DC,District of Columbia,South,South Atlantic\n"
        "TX,Texas,South,West South Central\n"
        "WA,Washington,West,Pacific\n"
    )
    return str(path)


@pytest.fixture(scope="session")
def states(spark: SparkSession, states_csv: str) -> DataFrame:
    return read_states(spark, states_csv)
