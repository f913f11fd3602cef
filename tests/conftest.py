from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from daybook.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_export
from tests.builders import write_export

# Test inputs are too small to justify the overhead of the optimising JIT compiler.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn512m"
)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.driver.extraJavaOptions", JAVA_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.stage.maxConsecutiveAttempts", "30")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a time zone far from UTC to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    yield session
    session.stop()


def get_folder_from_env(env_var: str, description: str) -> str:
    if env_var not in os.environ:
        pytest.fail(
            f"set {env_var} to the folder that holds {description}", pytrace=False
        )
    return os.environ[env_var]


@pytest.fixture(scope="session")
def exports() -> str:
    return get_folder_from_env("TEST_DATA_DIR", "the sample exports sf0.001 and sf0.01")


@pytest.fixture(scope="session")
def sample_export(exports) -> str:
    return os.path.join(exports, "sf0.001")


@pytest.fixture(scope="session")
def larger_export(exports) -> str:
    return os.path.join(exports, "sf0.01")


@pytest.fixture(scope="session")
def awkward_export(tmp_path_factory) -> str:
    return write_edge_case_export(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
