"""Shared fixtures for the Spark session and input data directories."""

import os
from pathlib import Path

import pytest

from larder.session import build_session
from larder.sources.warehouse import Warehouse
from tests import small_shop
from tests.odd_tables import EdgeCaseTableGenerator, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Shared Spark session, deliberately not in UTC so that time-zone-dependent results fail their tests."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[dict]]:
    return EdgeCaseTableGenerator(seed=1).all()


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory, odd_rows) -> str:
    """Directory of edge-case tables with nulls, duplicates, ties and out-of-range values."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def shop_dir(spark, tmp_path_factory) -> str:
    """Directory of tables small enough to compute every expected result by hand."""
    return write_tables(tmp_path_factory.mktemp("shop"), **small_shop.TABLES)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
