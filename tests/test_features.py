"""Test the feature table against manually computed values."""

from riskframe.plans import features
from tests.support import assert_same_rows, write_tables


def records(columns: str, rows: list[tuple]) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def test_features_at_window_boundaries(spark, tmp_path):
    transfers = [
        ("T1", "U1", "R1", "2026-01-01 00:00:00", 10, "d1", "GB.1"),
        # T2 and T3 occur exactly 12 hours after T1, in the same second as a failed login.
        ("T2", "U1", "R1", "2026-01-01 12:00:00", 20, "d1", "GB.1"),
        ("T3", "U1", "R2", "2026-01-01 12:00:00", 40, "d2", "US.3"),
        # T1 falls one second outside the 12-hour lookback window.
        ("T4", "U1", "R1", "2026-01-01 12:00:01", 70, "d2", None),
        # The sender's first login is one second after the transfer.
        ("T5", "U2", "R1", "2026-01-01 00:01:40", 5, None, "DE.4"),
        # The sender's latest login has no country, and the recipient has not been created yet.
        ("T6", "U3", "R2", "2026-01-01 00:01:40", 7, "d1", None),
    ]
    logins = [
        ("U1", "2025-12-31 23:59:59", "GB.1", 0),
        ("U1", "2026-01-01 00:00:00", "GB.1", 0),
        ("U1", "2026-01-01 11:59:59", "DE.2", 1),
        ("U1", "2026-01-01 12:00:00", "US.3", 0),
        ("U2", "2026-01-01 00:01:41", "DE.4", 1),
        ("U3", "2026-01-01 00:00:10", "GB.5", 1),
        ("U3", "2026-01-01 00:00:50", None, 1),
    ]
    data_dir = write_tables(
        tmp_path,
        users=records("user_id residence_country", [("U1", "GB"), ("U2", "US")]),
        recipients=records(
            "recipient_id created_ts",
            [("R1", "2025-12-31 00:00:00"), ("R2", "2026-01-01 06:00:00")],
        ),
        login_events=records("user_id login_ts ip_address login_success", logins),
        transfers=records(
            "transaction_id user_id recipient_id created_ts send_amount device_id ip_address",
            transfers,
        ),
    )
    expected = {
        "transaction_id": ["T1", "T2", "T3", "T4", "T5", "T6"],
        "txns_prior_1h": [0, 0, 0, 2, 0, 0],
        "txns_prior_12h": [0, 1, 1, 2, 0, 0],
        "amount_sent_prior_12h": [None, 10.0, 10.0, 60.0, None, None],
        "amount_vs_prior_avg": [None, 2.0, 4.0, 3.0, None, None],
        "failed_logins_prior_12h": [1, 1, 1, 1, 0, 0],
        "seconds_since_login": [None, 1, 1, 2, None, 50],
        "new_device": [True, False, True, False, None, True],
        "ip_login_mismatch": [False, True, False, True, True, False],
        "ip_residence_mismatch": [False, False, True, True, True, False],
        "recipient_age_seconds": [86400, 129600, 21600, 129601, 86500, -21500],
        "recipient_txns_30d": [0, 2, 1, 3, 1, 0],
        "distinct_senders_to_date": [0, 2, 1, 2, 1, 0],
        "is_night": [True, False, False, False, True, True],
    }
    result_df = features.fraud_feature_view(spark, data_dir).select(*expected)
    assert_same_rows(result_df.collect(), zip(*expected.values(), strict=True))
