"""Test incremental batch scoring against a full feature recompute over the merged table."""

import pytest

from riskframe.plans import models
from riskframe.plans.features.plain_sql import FRAUD_FEATURE_VIEW
from riskframe.plans.models.daily import read_alert_queue
from tests.support import (
    assert_same_rows,
    read_rows,
    run_sql,
    get_sample_data_path,
    simulate_incomplete_write,
    write_tables,
)


@pytest.fixture
def tables():
    table_names = (
        "users",
        "recipients",
        "login_events",
        "transfers",
        "fraud_labels",
        "transfer_updates",
    )
    tables = {
        name: read_rows(get_sample_data_path("sf0.001"), name) for name in table_names
    }
    for update in tables["transfer_updates"]:
        update["batch_no"] = 1 if update["batch_no"] <= 4 else 2
    # Repeat every other update from batch 1 as a newer version in batch 2, so some transfers score high twice.
    first_batch = [
        update for update in tables["transfer_updates"] if update["batch_no"] == 1
    ]
    tables["transfer_updates"] += [
        {**row, "batch_no": 2, "update_id": row["update_id"] + 10**9}
        for row in first_batch[::2]
    ]
    return tables


def test_batch_scoring_uses_merged_snapshot_and_recovers_from_incomplete_write(
    spark, tables, tmp_path
):
    merged = {row["transaction_id"]: row for row in tables["transfers"]}
    expected = []
    for batch in (1, 2):
        for update in tables["transfer_updates"]:
            key = update["transaction_id"]
            if (
                update["batch_no"] == batch
                and key
                and update["update_id"] > merged.get(key, {}).get("update_id", -1)
            ):
                merged[key] = update
        merged_dir = write_tables(
            tmp_path / f"after{batch}", **{**tables, "transfers": merged.values()}
        )
        sql = f"SELECT transaction_id, txns_prior_12h, new_device, recipient_txns_30d FROM ({FRAUD_FEATURE_VIEW})"
        rows = [
            row
            for row in run_sql(merged_dir, sql)[1]
            if merged[row[0]].get("batch_no") == batch
        ]
        expected += [
            (batch, key, merged[key]["update_id"], *values) for key, *values in rows
        ]

    data_dir = write_tables(tmp_path / "data", **tables)
    output_dir = tmp_path / "out"
    scored = sorted(
        models.score_daily_deliveries(
            spark, data_dir, str(output_dir), min_score=0.02
        ).collect()
    )
    assert_same_rows([row[:6] for row in scored], expected)
    first_alerts = {
        row.transaction_id: row.batch_no
        for row in reversed(scored)
        if row.score >= 0.02
    }
    assert 0 < len(first_alerts) < sum(row.score >= 0.02 for row in scored)
    assert_same_rows(
        [(row.transaction_id, row.batch_no) for row in scored if row.queued],
        first_alerts.items(),
    )

    simulate_incomplete_write(*output_dir.glob("delivery_scores.parquet/delivery=2-*"))
    assert_same_rows(
        models.score_daily_deliveries(
            spark, data_dir, str(output_dir), min_score=0.02
        ).collect(),
        scored,
    )
    queue_df = read_alert_queue(spark, str(output_dir)).select(
        "transaction_id", "batch_no"
    )
    assert_same_rows(queue_df.collect(), first_alerts.items())
    null_key_count = sum(
        update["transaction_id"] is None for update in tables["transfer_updates"]
    )
    assert (
        spark.read.parquet(f"{output_dir}/keyless_deliveries.parquet").count()
        == null_key_count
    )
