from collections.abc import Callable, Iterator
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_fuzzed_tables
from tests.support import data_dir, append_input_segment
from tillflow import Warehouse, build_session
from tillflow.queries.shared import REPORTING_PERIOD
from tillflow.warehouse import INPUTS


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use neither UTC nor the shop's time zone, to expose any dependency on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("tests", "local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a copy of the smallest dataset, fuzzed with every edge case the input tables allow."""
    return write_fuzzed_tables(data_dir("sf0.001"), tmp_path_factory.mktemp("odd"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Callable[..., Warehouse]:
    """Return a factory that opens this test's warehouse with settings overrides. Input tables start empty."""
    input_dir = append_input_segment(tmp_path / "input", **dict.fromkeys(INPUTS, ()))

    def open_warehouse(**overrides: object) -> Warehouse:
        settings = replace(REPORTING_PERIOD, **{"state_partitions": 1, **overrides})
        return Warehouse(
            spark,
            input_dir,
            str(tmp_path / "output"),
            str(tmp_path / "state"),
            settings,
        )

    return open_warehouse
