"""Shared Spark session and source data fixtures."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from salesprep.session import build_session
from salesprep.sizing import CHUNK_ROWS_SETTING
from tests import odd_tables

# Every example runs Spark jobs, so limit the number of examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "salesprep tests",
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with DST and a large UTC offset: results must not depend on the time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tiny_chunks(spark):
    """Treat any series or key with more than a few rows as too large for one task."""
    spark.conf.set(CHUNK_ROWS_SETTING, "5")
    yield
    spark.conf.unset(CHUNK_ROWS_SETTING)


def get_sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_source() -> str:
    return get_sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_source() -> str:
    return get_sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    empty_tables = {
        name: table.slice(0, 0) for name, table in odd_tables.build().items()
    }
    return odd_tables.write(tmp_path_factory.mktemp("empty"), empty_tables)
