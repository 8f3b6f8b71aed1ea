import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from forgelens.session import build_session
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.tables import write_tables

settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a daylight saving time zone to expose unintended zone conversions."""
    return build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )


@pytest.fixture(scope="session")
def sample_folder() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory) -> Path:
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["sample_folder", "odd_folder"])
def folder(request) -> Path:
    """Run a test on the sample data and on tables with nulls, ties, duplicates and hot keys."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def tables(spark, tmp_path_factory) -> Callable[..., Path]:
    """Return a function that writes rows to a source folder. Omitted tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), rows_by_table
    )


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override runtime config for one test, then restore it, unsetting previously unset keys."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable partition coalescing so small inputs span several partitions, like large ones."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def default_writers(spark, configure) -> None:
    """Simulate a caller-provided session, which sorts rows before a partitioned write."""
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    configure({conf_key: "0"})
    spark.conf.unset(conf_key)
