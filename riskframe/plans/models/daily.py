"""Incremental fraud detection: upsert each daily delivery, score it with the saved model and queue its alerts.

A delivery's scores are written last and act as its commit marker. Uncommitted output is either hidden from
readers or overwritten on retry, so rerunning after a failure neither loses rows nor duplicates alerts.
"""

from contextlib import nullcontext
from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from riskframe.operators.changes import get_latest_versions, filter_unapplied_updates
from riskframe.plans.features.backlog import Backlog
from riskframe.plans.ingest.deliveries import compute_delivery_names
from riskframe.plans.models import classifier
from riskframe.plans.models.classifier import CUTOFF
from riskframe.plans.models.queue import MIN_SCORE
from riskframe.schemas import TRANSFER_UPDATES, TRANSFERS
from riskframe.sources.keyed import KeyedTable
from riskframe.sources.paths import list_committed_partitions
from riskframe.sources.scratch import Staged, resolve_output_dir
from riskframe.sources.sinks import replace_table
from riskframe.sources.tables import (
    PaymentTables,
    read_or_empty,
    read_payment_tables,
    read_raw,
    table_path,
    with_derived_columns,
)

_KEY, _VERSION = TRANSFERS.key, "update_id"
_SCORES_SCHEMA = (
    "batch_no int, transaction_id string, update_id long, txns_prior_12h long, new_device boolean, "
    "recipient_txns_30d long, score double, queued boolean"
)
_ALERTS_SCHEMA = "batch_no int, transaction_id string, score double, user_id string, send_amount double"


def score_daily_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = CUTOFF,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Upsert each delivery in the feed, score its new and updated transfers, and queue each alert exactly once.

    The first run trains and saves the model and does the initial transfer load. Committed deliveries are skipped.
    """
    output_path = resolve_output_dir(spark, output_dir)
    transfers_table = _open_transfers_table(spark, output_path)
    if transfers_table.next_version() == 0:
        classifier.fit_and_save_model(
            *classifier.load_features_and_verdicts(spark, data_dir, output_path, None),
            cutoff,
            output_path,
        )
        transfers_table.replace(
            read_raw(spark, data_dir, TRANSFERS).withColumn(
                _VERSION, lit(None).cast("long")
            ),
            0,
        )

    tables = read_payment_tables(spark, data_dir)
    model = classifier.load_model(output_path)
    feed_df = read_raw(spark, data_dir, TRANSFER_UPDATES)
    committed = _list_committed_deliveries(spark, output_path)
    pending = {
        batch_no: name
        for batch_no, name in compute_delivery_names(feed_df).items()
        if name not in committed
    }
    if pending:
        updates = feed_df.filter(col("batch_no").isin(list(pending)))
        with Backlog(
            transfers_table.read(before=len(committed) + 1), updates, tables
        ) as backlog:
            for batch_no, name in pending.items():
                delivery_df = feed_df.filter(col("batch_no") == batch_no)
                process_delivery(
                    delivery_df, name, tables, model, output_path, min_score, backlog
                )
    return _read_committed_deliveries(
        spark, output_path, "delivery_scores", _SCORES_SCHEMA
    )


def process_delivery(
    updates: DataFrame,
    delivery_name: str,
    tables: PaymentTables,
    model: LogisticRegressionModel,
    output_path: str,
    min_score: float = MIN_SCORE,
    backlog: Backlog | None = None,
) -> None:
    """Upsert and score one delivery and queue its alerts, unless ``delivery_name`` is already committed.

    Accounts and logins are read from ``tables``, and transfers from the table under ``output_path``.
    Consecutive deliveries can share a ``backlog`` of all their updates to avoid recomputing the history.
    """
    spark = updates.sparkSession
    committed = _list_committed_deliveries(spark, output_path)
    if delivery_name in committed:
        return

    def write_partition(df: DataFrame, table_name: str) -> None:
        replace_table(
            df, f"{table_path(output_path, table_name)}/delivery={delivery_name}"
        )

    write_partition(updates.filter(col(_KEY).isNull()), "keyless_deliveries")
    transfers_table = _open_transfers_table(spark, output_path)
    version = len(committed) + 1
    snapshot_df = transfers_table.read(before=version)
    unapplied_df = filter_unapplied_updates(
        get_latest_versions(updates, _KEY, _VERSION), snapshot_df, _KEY, _VERSION
    )
    with Staged(with_derived_columns(unapplied_df, TRANSFERS)) as changes:
        transfers_table.merge(changes.frame, version)
        with (
            nullcontext(backlog)
            if backlog
            else Backlog(snapshot_df, changes.frame, tables)
        ) as active_backlog:
            features = active_backlog.apply(changes.frame)
            scored_df = classifier.with_score(
                classifier.with_model_inputs(features), model
            )
            scored_df = scored_df.join(
                changes.frame.select(_KEY, "batch_no", _VERSION), _KEY
            )
            existing_alerts = read_alert_queue(spark, output_path).select(
                _KEY, lit(True).alias("_alerted")
            )
            should_queue = (col("score") >= min_score) & col("_alerted").isNull()
            with Staged(
                scored_df.join(existing_alerts, _KEY, "left").withColumn(
                    "queued", should_queue
                )
            ) as result:
                write_partition(
                    result.frame.filter("queued").to(
                        StructType.fromDDL(_ALERTS_SCHEMA)
                    ),
                    "delivery_alerts",
                )
                write_partition(
                    result.frame.to(StructType.fromDDL(_SCORES_SCHEMA)),
                    "delivery_scores",
                )


def read_alert_queue(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the alerts from all committed deliveries, at most one per transfer."""
    return _read_committed_deliveries(
        spark, output_path, "delivery_alerts", _ALERTS_SCHEMA
    )


def _list_committed_deliveries(spark: SparkSession, output_path: str) -> set[str]:
    return list_committed_partitions(
        spark, table_path(output_path, "delivery_scores"), "delivery"
    )


def _open_transfers_table(spark: SparkSession, output_path: str) -> KeyedTable:
    schema = StructType(list(TRANSFERS.schema)).add(_VERSION, "long")
    return KeyedTable(spark, f"{output_path}/scored_transfers", schema, (_KEY,))


def _read_committed_deliveries(
    spark: SparkSession, output_path: str, table_name: str, schema: str
) -> DataFrame:
    committed = sorted(_list_committed_deliveries(spark, output_path))
    return read_or_empty(
        spark,
        StructType.fromDDL(schema),
        table_path(output_path, table_name),
        [f"delivery={n}" for n in committed],
    )
