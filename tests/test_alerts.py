"""Tests for rule-based alerts, using boundary cases with hand-computed expected results."""

from datetime import datetime, timedelta

import pytest

from riskframe.functions.times import DAY, HOUR, WEEK
from riskframe.plans import alerts
from tests.support import assert_same_rows, write_tables


def at(epoch_seconds: int) -> str:
    return str(datetime(1970, 1, 1) + timedelta(seconds=epoch_seconds))


def transfer(key: str, epoch_seconds: int, **overrides: object) -> dict:
    return {
        "transaction_id": key,
        "user_id": "U",
        "created_ts": at(epoch_seconds),
        **overrides,
    }


def login(
    user_id: str, epoch_seconds: int, success: int, ip_address: str = "GB.1"
) -> dict:
    return {
        "user_id": user_id,
        "login_ts": at(epoch_seconds),
        "login_success": success,
        "ip_address": ip_address,
    }


def test_account_takeover_requires_three_failed_logins_within_an_hour_and_new_device_or_foreign_ip(
    spark, tmp_path
):
    known_device_and_ip = {"device_id": "old", "ip_address": "GB.1"}
    transfers = [
        transfer("first", 0, **known_device_and_ip),
        transfer(
            "same second as the third failure", 102, device_id="a", ip_address="GB.1"
        ),
        transfer("nothing new", 200, **known_device_and_ip),
        transfer("abroad", 300, device_id=None, ip_address="US.1"),
        transfer("last second", 100 + HOUR, device_id="b", ip_address="GB.1"),
        transfer("too late", 101 + HOUR, device_id="c", ip_address="US.1"),
    ]
    failed_logins = [login("U", t, 0) for t in (100, 101, 102)]
    users = [{"user_id": "U", "residence_country": "GB"}]
    data_dir = write_tables(
        tmp_path, users=users, transfers=transfers, login_events=failed_logins
    )
    alerts_df = alerts.account_takeover_alerts(spark, data_dir)
    assert_same_rows(
        alerts_df.collect(),
        [("abroad", "U", 3, False, True), ("last second", "U", 3, True, False)],
    )


def test_card_testing_burst_allows_five_minute_gaps_and_ignores_larger_amounts(
    spark, tmp_path
):
    small_transfers = [
        transfer(f"T{t}", t, send_amount=2.5, status="failed" * (t == 0))
        for t in (0, 300, 600, 900, 1200, 1501)
    ]
    out_of_range_transfers = [
        transfer("ten", 1300, send_amount=10.0),
        transfer("zero", 1400, send_amount=0.0),
    ]
    alerts_df = alerts.card_testing_bursts(
        spark,
        write_tables(tmp_path, transfers=small_transfers + out_of_range_transfers),
    )
    assert_same_rows(alerts_df.collect(), [("U", 0, 1200, 5, 1, 12.5)])


def test_structuring_window_covers_full_day_and_includes_current_transfer(
    spark, tmp_path
):
    rows = [(0, 900.0, "R1"), (5, 999.5, "R1"), (6, 1000.0, "R3"), (7, 899.5, "R3")]
    rows += [(DAY, 950.0, "R2"), (DAY + 6, 950.0, "R2")]
    transfers = [
        transfer(f"T{t}", t, send_amount=amount, recipient_id=recipient)
        for t, amount, recipient in rows
    ]
    alerts_df = alerts.structuring_alerts(
        spark, write_tables(tmp_path, transfers=transfers)
    )
    assert_same_rows(alerts_df.collect(), [(f"T{DAY}", "U", 3, 2849.5, 2, 0)])


def test_mule_alert_requires_five_distinct_senders_within_a_week(spark, tmp_path):
    times_by_recipient = {
        "mule": (10, 11, 12, 13, 10 + WEEK, 9 * WEEK),
        "slow": (10, 11, 12, 13, 11 + WEEK),
    }
    transfers = [
        transfer(f"{recipient}{t}", t, user_id=f"U{t}", recipient_id=recipient)
        for recipient in times_by_recipient
        for t in times_by_recipient[recipient]
    ]
    recipients = [{"recipient_id": "mule", "created_ts": at(10)}]
    data_dir = write_tables(tmp_path, transfers=transfers * 2, recipients=recipients)
    assert_same_rows(
        alerts.mule_recipients(spark, data_dir).collect(),
        [("mule", 5, 10 + WEEK, 6, WEEK)],
    )


def test_credential_stuffing_uses_hourly_tumbling_windows(spark, tmp_path):
    logins = [login(f"U{n}", HOUR - 1, 0, "A") for n in (1, 1, 2, 3, 4, 5)] + [
        login("U1", 0, 1, "A")
    ]
    logins += [login(f"U{n}", HOUR - 4 + n, 0, "B") for n in range(5)]
    alerts_df = alerts.credential_stuffing_addresses(
        spark, write_tables(tmp_path, login_events=logins)
    )
    assert_same_rows(alerts_df.collect(), [("A", 0, 7, 6, 5, 1)])


def test_country_hop_requires_successful_logins_at_most_an_hour_apart(spark, tmp_path):
    logins = [
        login("U", 0, 1),
        login("U", 9, 0, "DE.1"),
        login("U", HOUR, 1, "US.1"),
        login("U", 2 * HOUR + 1, 1),
    ]
    alerts_df = alerts.login_country_hops(
        spark, write_tables(tmp_path, login_events=logins)
    )
    assert_same_rows(alerts_df.collect(), [("U", 0, "GB", HOUR, "US")])


@pytest.fixture
def signalled(tmp_path):
    transfers = [
        transfer("A", 0, send_amount=900.0, device_id="d1"),
        transfer("B", 1, send_amount=950.0, device_id="d2"),
        transfer("C", 2, send_amount=1000.0, device_id="d3"),
        transfer("D", 3, send_amount=1.0, device_id="d4"),
        transfer("E", 30 * DAY, device_id="d5", recipient_id="R"),
        transfer("F", 30 * DAY + 1, device_id="d6", recipient_id="R"),
    ]
    return write_tables(
        tmp_path,
        transfers=transfers,
        login_events=[login("U", 2, 0)],
        recipients=[{"recipient_id": "R", "created_ts": at(0)}],
        fraud_labels=[
            {"transaction_id": key, "is_fraud": key == "A"} for key in "ABCD"
        ],
    )


def test_daily_queue_ranks_by_signal_count_then_amount(spark, signalled):
    assert_same_rows(
        alerts.daily_rule_alert_queue(spark, signalled, capacity=2).collect(),
        [
            ("1970-01-01", 1, "D", 3, "burst,failed_login,new_device"),
            ("1970-01-01", 2, "B", 2, "near_threshold,new_device"),
            ("1970-01-31", 1, "E", 2, "new_device,young_recipient"),
        ],
    )


def test_signal_lift_is_precision_over_fraud_base_rate(spark, signalled):
    assert_same_rows(
        alerts.signal_lift(spark, signalled).collect(),
        [
            ("burst", 1, 0, 0.0, 0.0, 0.0),
            ("failed_login", 1, 0, 0.0, 0.0, 0.0),
            ("near_threshold", 2, 1, 0.5, 1.0, 2.0),
            ("new_device", 4, 1, 0.25, 1.0, 1.0),
            ("young_recipient", 0, 0, None, 0.0, None),
        ],
    )
