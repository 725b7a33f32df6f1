from __future__ import annotations

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from cdcmart.session import build_session
from tests.odd_bank import write_edge_case_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "cdcmart-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Results must not depend on the session time zone, so use one with a half-hour offset and DST.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def odd_bank(tmp_path_factory) -> str:
    """Create a directory of small datasets that cover edge cases."""
    data_dir = tmp_path_factory.mktemp("odd-bank")
    write_edge_case_datasets(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_bank(tmp_path_factory) -> str:
    """Create a directory of empty datasets."""
    data_dir = tmp_path_factory.mktemp("empty-bank")
    write_edge_case_datasets(data_dir, size=0)
    return str(data_dir)
