"""Fixture for the larger sample dataset, used by tests that need many labels."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def larger_sample_dir():
    """Return the directory of the sample dataset with 10,000 documents."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
