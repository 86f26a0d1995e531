from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from quejario.operators.sizing import ROWS_PER_TASK_SETTING
from quejario.session import settings
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with a DST gap at midnight, which must not affect results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Havana")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def large_scale(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths on small data: no broadcasts, salted keys, split sequences."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", ROWS_PER_TASK_SETTING: "20"}
    with settings(spark, conf):
        yield


@pytest.fixture(params=["small", "large"])
def any_scale(request: pytest.FixtureRequest) -> None:
    if request.param == "large":
        request.getfixturevalue("large_scale")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    tables = {name: table.slice(0, 0) for name, table in awkward_tables.build().items()}
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), tables)
