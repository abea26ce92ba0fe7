"""Shared pytest fixtures: the Spark session, test data directories and config overrides."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from quarterwatt.operators.timeline import MAX_SERIES_ROWS_KEY
from quarterwatt.session import build_session
from tests.market import write_edge_case_market

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session whose time zone has a fractional-hour UTC offset and DST, to expose time zone dependence."""
    overrides = {
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session(local_cores=4, settings=overrides)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_market(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that sets Spark config values, and unset them after the test."""
    overridden_keys = []

    def set_conf(key: str, value: object) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def short_slices(configure) -> None:
    """Force even small series to be split into slices shorter than any lookback window."""
    configure(MAX_SERIES_ROWS_KEY, 64)
