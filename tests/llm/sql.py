"""Comparing a result with a DuckDB statement over a folder's documents."""

from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.support import assert_same_rows


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    path = Path(data_dir) / "documents.parquet"
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
    )
    expected = connection.sql(sql)
    assert result.columns == list(expected.columns)
    assert_same_rows(result.collect(), expected.fetchall())
