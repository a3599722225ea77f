"""Spark session and input table fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tests.hostile import write_edge_case_tables
from tillwatch.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Daylight saving and a half-hour offset expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the sample tables, which have 10,000 payments each."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    """Generate tables with skewed keys and edge-case values, and return their directory."""
    data_dir = tmp_path_factory.mktemp("hostile")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="module", params=["sample", "hostile"])
def tables_dir(request):
    """Parametrize a test over the sample and edge-case table directories."""
    return request.getfixturevalue(f"{request.param}_dir")
