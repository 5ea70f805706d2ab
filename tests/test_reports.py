"""Tests for approximate reports against exact results, and for parameterized reports."""

import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from riskframe.plans import reports
from riskframe.plans.plain_sql import TIMED_TABLES
from riskframe.schemas import PAYMENT_TABLES
from tests.support import read_rows, run_sql, get_sample_data_path


@pytest.fixture(params=["large sample", "awkward"])
def data_dir(request, awkward):
    return awkward if request.param == "awkward" else get_sample_data_path("sf0.1")


def test_active_senders(spark, data_dir):
    _, exact_rows = run_sql(
        data_dir,
        f"""{TIMED_TABLES},
        sent AS (
            SELECT receive_currency AS currency, moment::DATE AS d, user_id, count(*) AS n FROM tx
            WHERE user_id IS NOT NULL AND currency IS NOT NULL AND t IS NOT NULL GROUP BY ALL
        ),
        daily AS (SELECT currency, d, sum(n)::BIGINT AS n, count(*) AS senders FROM sent GROUP BY ALL)
        SELECT currency, d::VARCHAR, n, senders,
               (SELECT count(DISTINCT user_id) FROM sent s WHERE s.currency = x.currency AND x.d - s.d BETWEEN 0 AND 29)
        FROM daily x""",
    )
    for actual, expected in zip(
        sorted(reports.approx_active_senders(spark, data_dir).collect()),
        sorted(exact_rows),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05)


def test_amount_quantiles(spark, data_dir):
    amounts_by_corridor = defaultdict(list)
    for row in read_rows(data_dir, "transfers"):
        if (row["send_amount"] or 0) > 0:
            amounts_by_corridor[row["send_currency"], row["receive_currency"]].append(
                row["send_amount"]
            )
    for row in reports.approx_amount_quantiles(spark, data_dir).collect():
        amounts = sorted(amounts_by_corridor.pop(row[:2]))
        assert row.n == len(amounts)
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert estimate in amounts
            assert bisect_left(amounts, estimate) <= (quantile + 0.001) * row.n + 1
            assert bisect_right(amounts, estimate) >= (quantile - 0.001) * row.n - 1
    assert not amounts_by_corridor


def test_heavy_hitters(spark, data_dir):
    transfers = read_rows(data_dir, "transfers")
    actual = reports.approx_heavy_hitters(spark, data_dir).collect()
    for column in ("user_id", "recipient_id", "device_id", "ip_address"):
        counts = Counter(row[column] for row in transfers if row[column] is not None)
        total, heavy_hitters = counts.total(), [
            row for row in actual if row.column_name == column
        ]
        assert {value for value, n in counts.items() if n >= 0.002 * total} <= {
            row.value for row in heavy_hitters
        }
        for row in heavy_hitters:
            assert row.n_total == total
            assert counts[row.value] >= 0.001 * total
            assert abs(row.n_estimate - counts[row.value]) <= 0.0005 * total


def test_column_cardinality(spark, data_dir):
    profile = {
        row[:2]: row[2:]
        for row in reports.approx_column_cardinality(spark, data_dir).collect()
    }
    for table in PAYMENT_TABLES:
        rows = read_rows(data_dir, table.name)
        for column in table.columns:
            values = [row[column] for row in rows]
            distinct_count = pytest.approx(len(set(values) - {None}), rel=0.05)
            assert profile.pop((table.name, column)) == (
                len(values),
                values.count(None),
                distinct_count,
            )
    assert not profile


def test_previews_return_complete_rows(spark, awkward):
    rows = reports.preview_tables(spark, awkward).collect()
    assert Counter(row.table_name for row in rows) == {
        "users": 5,
        "recipients": 5,
        "login_events": 5,
        "transfers": 2,
    }
    for table_name, row_json in rows:
        assert any(
            source_row.items() <= json.loads(row_json).items()
            for source_row in read_rows(awkward, table_name)
        )


def test_transfer_lookup_is_case_sensitive(spark, awkward):
    assert reports.transfer_lookup(spark, awkward, transaction_id="T007").count() == 1
    assert reports.transfer_lookup(spark, awkward, transaction_id="t007").isEmpty()


def test_sql_can_query_derived_columns(spark, awkward):
    sql = "SELECT min(created_epoch) FROM transactions WHERE ip_country = 'GB'"
    assert reports.query_tables(spark, awkward, sql=sql).first()[0] == -1
