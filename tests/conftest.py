"""Shared fixtures. ``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from ordermill.plans.warehouse import NAMESPACES
from ordermill.session import local_session, session_settings
from ordermill.sources.scratch import release_scratch, scratch_folder
from tests import marketplaces

# Disable automatic broadcast joins and partition coalescing so that small data is planned like large data.
CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        # The suite runs many short queries, so it is fastest with only the C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = local_session(8, settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    release_scratch(session)
    session.stop()


@pytest.fixture
def like_a_cluster(spark):
    with session_settings(spark, CLUSTER_SETTINGS):
        yield


@pytest.fixture
def forget_catalog(spark):
    """Return a function that drops the warehouse namespaces from the session catalog without deleting their files."""

    def drop_namespaces() -> None:
        for namespace in NAMESPACES:
            if spark.catalog.databaseExists(namespace):
                scratch_dir = scratch_folder(spark, "namespace")
                spark.sql(f"ALTER NAMESPACE {namespace} SET LOCATION '{scratch_dir}'")
                spark.sql(f"DROP NAMESPACE {namespace} CASCADE")

    return drop_namespaces


@pytest.fixture
def empty_catalog(forget_catalog):
    forget_catalog()
    yield
    forget_catalog()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def unruly(tmp_path_factory) -> str:
    return marketplaces.write(
        tmp_path_factory.mktemp("unruly"), **marketplaces.make_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return marketplaces.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def marketplace(tmp_path_factory):
    """Return a factory that writes the given tables to a temporary directory. Omitted tables are empty."""
    return lambda **tables: marketplaces.write(
        tmp_path_factory.mktemp("tables"), **tables
    )
