"""Shared Spark session and data directory fixtures."""

import os
from pathlib import Path

import pytest

from tests import awkward
from tests.support import (
    arrow_table,
    start_test_session,
    temporary_settings,
    write_data_dir,
)


@pytest.fixture(scope="session")
def spark():
    session = start_test_session()
    yield session
    session.stop()


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a schema and tuples."""
    return lambda schema, rows: spark.createDataFrame(arrow_table(schema, rows), schema)


@pytest.fixture
def many_tasks(spark):
    """Disable partition coalescing and automatic broadcast joins to mimic plans on large data."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def csv_folder(tmp_path_factory):
    """Return a factory that writes strings to 1.csv, 2.csv, etc. in a new directory."""

    def write_csv_files(*contents):
        directory = tmp_path_factory.mktemp("files")
        for number, content in enumerate(contents, start=1):
            (directory / f"{number}.csv").write_bytes(content.encode())
        return str(directory)

    return write_csv_files


@pytest.fixture(scope="session")
def generated_dir():
    """Return a data directory with thousands of generated rows per table."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Return a data directory with a few hand-written edge-case rows per table."""
    return write_data_dir(tmp_path_factory.mktemp("awkward"), awkward.TABLES)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Return a data directory in which every table is empty."""
    tables = {name: (schema, []) for name, (schema, _) in awkward.TABLES.items()}
    return write_data_dir(tmp_path_factory.mktemp("empty"), tables)
