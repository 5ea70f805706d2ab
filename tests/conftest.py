from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from riskframe.session import build_session
from tests import awkward_data
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # The suite runs thousands of small queries, so retain little UI history and enlarge the codegen cache.
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    session = build_session("riskframe tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a small data directory with edge cases and invalid records."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_data.tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory with empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))
