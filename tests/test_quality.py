"""Test the data quality checks against manually computed results."""

from datetime import date

from riskframe.plans import quality, reports
from tests.support import assert_same_rows, write_tables


def test_each_injected_violation_is_counted_once(spark, tmp_path):
    defaults = {
        "user_id": "U",
        "recipient_id": "R",
        "created_ts": "2026-01-03 00:00:00",
        "send_amount": 1.0,
        "fx_rate": 1.0,
        "fee_amount": 0.0,
        "status": "completed",
    }
    violations = [
        {"transaction_id": "1"},
        {"send_amount": 0.0},
        {"fee_amount": -0.01},
        {"user_id": None},
        {"recipient_id": "r"},
        {"status": "failed"},
        {"decline_reason": "low_balance"},
        # Sorts after signup_ts as a string, but is one millisecond earlier as a timestamp.
        {"created_ts": "2026-01-02T00:00:00.499"},
    ]
    user = {
        "user_id": "U",
        "signup_ts": "2026-01-02 00:00:00.5",
        "residence_country": "NA",
        "kyc_level": "standard",
    }
    data_dir = write_tables(
        tmp_path,
        users=[{**user, "birth_year": 2014, "kyc_verified_ts": "2026-01-02 00:00:00"}],
        recipients=[
            {
                "recipient_id": "R",
                "created_ts": "2026-01-01 00:00:00",
                "receive_country": "KE",
            }
        ],
        transfers=[
            {"transaction_id": str(n), **defaults, **violation}
            for n, violation in enumerate(violations)
        ],
    )
    report_df = quality.validate_payment_tables(spark, data_dir).filter(
        "n > 0 AND section NOT IN ('rows', 'values')"
    )
    assert sorted(map(tuple, report_df.drop("value").collect())) == [
        ("duplicates", "transfers.transaction_id", 1),
        ("nulls", "transfers.user_id", 1),
        ("order", "transfer_before_signup", 1),
        ("order", "verified_before_signup", 1),
        ("orphans", "transfers.recipient_id", 1),
        ("orphans", "transfers.user_id", 1),
        ("range", "transfers.fee_amount", 1),
        ("range", "transfers.send_amount", 1),
        ("range", "users.birth_year", 1),
        ("status", "completed_with_reason", 1),
        ("status", "failed_without_reason", 1),
    ]
    next_year_violations = dict(
        quality.range_violations(spark, data_dir, as_of=date(2027, 1, 1)).collect()
    )
    assert next_year_violations["users.birth_year"] == 0


def test_empty_tables_report_zero_for_every_check(spark, empty):
    assert [
        row.n for row in quality.validate_payment_tables(spark, empty).collect()
    ] == [0] * 37
    assert tuple(reports.star_join_check(spark, empty).first()) == (0, 0, 0, 0, 0, True)


def test_daily_trend_counts_exact_duplicates_but_not_conflicting_versions(
    spark, tmp_path
):
    def make_row(key, day, **overrides):
        defaults = {
            "user_id": "U",
            "device_id": "d",
            "ip_address": "GB.1",
            "created_ts": f"2026-01-{day:02} 23:59:59",
        }
        return {"transaction_id": key, **defaults, **overrides}

    transfers = [
        *[make_row("A", 1)] * 3,
        make_row("A", 1, device_id=None),
        *[make_row(None, 1, user_id="u")] * 2,
    ]
    transfers += [
        make_row("B", 1),
        make_row("C", 8, ip_address=None),
        make_row("D", 16),
    ]
    trend_df = quality.daily_quality_trend(
        spark, write_tables(tmp_path, users=[{"user_id": "U"}], transfers=transfers)
    )
    assert_same_rows(
        trend_df.drop("table_name").collect(),
        [
            ("2026-01-01", 7, 3, 2, 1, 0, None),
            ("2026-01-08", 1, 0, 0, 0, 1, 1.0),
            ("2026-01-16", 1, 0, 0, 0, 0, None),
        ],
    )


def test_fx_rate_outliers_deviate_over_ten_percent_from_daily_median(spark, tmp_path):
    defaults = {
        "created_ts": "2026-01-01 10:00:00",
        "send_currency": "GBP",
        "receive_currency": "KES",
    }
    rates = [0.0, 89.0, 90.0, 99.0, 101.0, 110.0, 111.0]
    transfers = [
        {"transaction_id": f"T{rate:.0f}", "fx_rate": rate, **defaults}
        for rate in rates
    ]
    transfers.append(
        {
            **defaults,
            "transaction_id": "next day",
            "fx_rate": 500.0,
            "created_ts": "2026-01-02 00:00:00",
        }
    )
    outliers_df = quality.fx_rate_outliers(
        spark, write_tables(tmp_path, transfers=transfers)
    )
    assert_same_rows(
        outliers_df.collect(),
        [("T89", 89.0, 100.0, 0.89), ("T111", 111.0, 100.0, 1.11)],
    )


def test_suggests_category_only_for_case_or_padding_mismatches(spark, tmp_path):
    transfers = [
        {"status": status} for status in ("failed", " Failed", "faild", "faild", None)
    ]
    allowed = [{"column_name": "transfers.status", "allowed_value": "failed"}]
    result_df = quality.unexpected_categories(
        spark, write_tables(tmp_path, transfers=transfers, allowed_values=allowed)
    )
    assert_same_rows(
        result_df.drop("column_name").collect(),
        [(" Failed", 1, 0.2, "failed"), ("faild", 2, 0.4, None)],
    )
