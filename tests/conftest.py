"""Shared fixtures: a local Spark session and input table directories."""

import os
from pathlib import Path

import pytest

from ludorec.session import build_session
from ludorec.sources.tables import SCHEMAS
from tests import odd_tables
from tests.support import LARGE_SCALE_CONF, configured, append_rows


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # The tests run thousands of tiny queries, so per-query overhead dominates the runtime.
            "spark.driver.memory": "3g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "3000",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "5",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_huge(spark):
    with configured(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small", "as_if_huge"])
def any_size(request, spark):
    with configured(spark, LARGE_SCALE_CONF if request.param == "as_if_huge" else {}):
        yield


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("odd")
    for table, rows in odd_tables.build_tables().items():
        for part in range(3):
            append_rows(input_dir, table, rows[part::3])
    return str(input_dir)


@pytest.fixture(params=["odd_dir", "larger_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Create input tables that are all empty except ``dataset_files`` and ``model_trials``."""
    input_dir = tmp_path_factory.mktemp("empty")
    rows = odd_tables.build_tables()
    for table in SCHEMAS:
        append_rows(
            input_dir,
            table,
            rows[table] if table in ("dataset_files", "model_trials") else [],
        )
    return str(input_dir)
