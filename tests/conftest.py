"""Shared fixtures: a local Spark session and the shop test datasets."""

import os
from pathlib import Path

import pytest

from rowtide.operators import timeline
from rowtide.runtime.session import build_session
from tests.support.odd_shop import write_edge_case_shop

pytest.register_assert_rewrite("tests.support.results")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.master": "local[4]",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "2",
        # This time zone has a DST transition within the test data; no result should depend on it.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(temp_dir / "scratch"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.memory": "4g",
        # The inputs are too small to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("rowtide tests", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_shop():
    """Return the path to a small shop dataset with realistic traffic."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def busy_shop():
    """Return the path to a shop dataset large enough for meaningful estimates."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    """Write a synthetic dataset with many ties, nulls and malformed records; return its path."""
    data_dir = tmp_path_factory.mktemp("odd_shop")
    write_edge_case_shop(data_dir)
    return str(data_dir)


@pytest.fixture
def slice_into(monkeypatch):
    """Force timelines to split even small inputs into slices of roughly the given row count."""

    def configure(rows_per_slice):
        monkeypatch.setattr(timeline, "UNSLICED_ROWS", rows_per_slice)
        monkeypatch.setattr(timeline, "MIN_SLICE_ROWS", rows_per_slice)
        monkeypatch.setattr(timeline, "SLICES_PER_TASK", timeline.MAX_SLICES)

    return configure
