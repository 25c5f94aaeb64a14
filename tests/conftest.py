"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import contextmanager

import pytest

from termloom.operators.hmm.sequences import BLOCK_STEPS_SETTING
from termloom.runtime.session import build_session
from termloom.runtime.sizing import BROADCAST_LIMIT_SETTING
from tests.support import tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the shared sample data directory. Set `TEST_SCALE` to use another scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{os.environ.get('TEST_SCALE', 'sf0.01')}"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return tables.write_tables(
        tmp_path_factory.mktemp("awkward"), **tables.EDGE_CASE_TABLES
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    empty_tables = dict.fromkeys(tables.EDGE_CASE_TABLES, [])
    return tables.write_tables(tmp_path_factory.mktemp("empty"), **empty_tables)


@pytest.fixture(scope="session", params=["awkward", "sample", "empty"])
def data_dir(request):
    """Parametrize over the edge-case, sample and empty data directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@contextmanager
def _temporary_conf(spark, name, value):
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


@pytest.fixture
def nothing_fits_broadcast(spark):
    with _temporary_conf(spark, BROADCAST_LIMIT_SETTING, "0"):
        with _temporary_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            yield


@pytest.fixture
def little_fits_broadcast(spark):
    """Limit broadcasts to a few dozen short rows."""
    with _temporary_conf(spark, BROADCAST_LIMIT_SETTING, "4000"):
        with _temporary_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            yield


@pytest.fixture
def tiny_file_blocks(spark):
    """Split even small files into blocks, most of which start in the middle of a record."""
    with _temporary_conf(spark, "spark.sql.files.maxPartitionBytes", "48"):
        yield


@pytest.fixture
def tiny_blocks(spark):
    """Split even short sequences into blocks, with several levels of block grouping."""
    with _temporary_conf(spark, BLOCK_STEPS_SETTING, "3"):
        yield
