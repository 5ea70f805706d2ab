"""Test incremental backlog features against a full recompute over the merged table, using synthetic updates."""

from random import Random

import pytest

from riskframe.operators.skew import HOT_KEY_ROWS_CONF, TASK_ROWS_CONF
from riskframe.plans.features.backlog import Backlog
from riskframe.plans.features.plain_sql import FRAUD_FEATURE_VIEW
from riskframe.schemas import TRANSFER_UPDATES, TRANSFERS
from riskframe.sources.tables import read_payment_tables, read_raw, read_table
from tests import awkward_data
from tests.support import assert_same_rows, run_sql, settings, write_tables


def delivery(batch_no, transfers):
    """Yield a batch of new transfers and updates that change the account, device, time or amount of existing ones."""
    rng = Random(batch_no)
    keys = [row["transaction_id"] for row in transfers[::3]] + [
        f"new{n}" for n in range(30)
    ]
    mutable_columns = [
        "user_id",
        "recipient_id",
        "device_id",
        "created_ts",
        "send_amount",
    ]
    for key in rng.sample(keys, len(keys) * 2 // 3):
        column = rng.choice(mutable_columns)
        change = {
            column: rng.choice(
                [None, *(row[column] for row in rng.sample(transfers, 4))]
            )
        }
        yield {
            **rng.choice(transfers),
            **change,
            "transaction_id": key,
            "batch_no": batch_no,
        }


@pytest.mark.parametrize("busy_rows", [10_000, 25], ids=["no busy key", "busy keys"])
def test_incremental_features_match_full_recompute_without_rescanning_history(
    spark, tmp_path, busy_rows
):
    tables = awkward_data.tables()
    transfers = [dict.fromkeys(TRANSFERS.columns) | row for row in tables["transfers"]]
    batches = {batch_no: list(delivery(batch_no, transfers)) for batch_no in (1, 2)}
    data_dir = write_tables(
        tmp_path / "data", **{**tables, "transfer_updates": batches[1] + batches[2]}
    )
    transfers_df = read_raw(spark, data_dir, TRANSFERS)
    updates_df = read_table(spark, data_dir, TRANSFER_UPDATES)
    with (
        settings(spark, {HOT_KEY_ROWS_CONF: busy_rows, TASK_ROWS_CONF: 500}),
        Backlog(
            transfers_df, updates_df, read_payment_tables(spark, data_dir)
        ) as backlog,
    ):
        for batch_no, updates in batches.items():
            updated_keys = {row["transaction_id"] for row in updates}
            transfers = [
                row for row in transfers if row["transaction_id"] not in updated_keys
            ] + updates
            merged_dir = write_tables(
                tmp_path / f"after{batch_no}", **{**tables, "transfers": transfers}
            )
            columns, recomputed_rows = run_sql(merged_dir, FRAUD_FEATURE_VIEW)
            features_df = backlog.apply(
                updates_df.filter(f"batch_no = {batch_no}")
            ).select(*columns)
            assert_same_rows(
                features_df.collect(),
                [row for row in recomputed_rows if row[0] in updated_keys],
            )
            assert not any(
                "/transfers." in file or "/login_events." in file
                for file in features_df.inputFiles()
            )
