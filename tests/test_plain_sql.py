"""Test that every batch job with a reference SQL query returns the same rows as that query."""

import importlib

import pytest

from riskframe.operators.lexicon import BROADCAST_BYTES_CONFIG_KEY
from riskframe.operators.skew import HOT_KEY_ROWS_CONF
from riskframe.plans import (
    alerts,
    features,
    ingest,
    models,
    network,
    quality,
    reports,
    spam,
)
from tests.support import assert_matches_sql, get_sample_data_path, settings


def discover_sql_jobs():
    for package in (ingest, quality, reports, features, alerts, network, models, spam):
        sql_module = importlib.import_module(f"{package.__name__}.plain_sql")
        for name in package.__all__:
            if hasattr(sql_module, name.upper()):
                yield pytest.param(
                    getattr(package, name), getattr(sql_module, name.upper()), id=name
                )


SQL_JOBS = list(discover_sql_jobs())


@pytest.mark.parametrize(("job", "sql"), SQL_JOBS)
def test_matches_sql_on_sample_data(spark, job, sql):
    data_dir = get_sample_data_path("sf0.001")
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize(("job", "sql"), SQL_JOBS)
def test_matches_sql_on_edge_cases_with_low_size_thresholds_and_non_utc_timezone(
    spark, awkward, job, sql
):
    low_thresholds = {HOT_KEY_ROWS_CONF: 100, BROADCAST_BYTES_CONFIG_KEY: 250}
    with settings(
        spark, {**low_thresholds, "spark.sql.session.timeZone": "Pacific/Chatham"}
    ):
        assert_matches_sql(job(spark, awkward), awkward, sql)
