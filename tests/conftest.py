"""Shared Spark session and data directory fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from walletgrade.session import MAX_GROUP_ROWS_KEY, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Local session in a time zone far from UTC, to catch time-zone-dependent results."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # Compilation time dominates execution time across hundreds of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.debug.maxToStringFields": "200",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("walletgrade-tests", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def splitting_spark(spark: SparkSession) -> SparkSession:
    """Session that splits groups over 20 rows, so small inputs exercise large-data code paths."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_KEY, "20")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    """Directory of sample tables with about 1,400 wallets."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small synthetic tables with dirty data, ties and skew."""
    return made_up.write_data_dir(
        tmp_path_factory.mktemp("awkward"), made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of tables with no events; only weight_sets is populated."""
    tables = {"weight_sets": made_up.weight_sets()}
    return made_up.write_data_dir(tmp_path_factory.mktemp("empty"), tables)
