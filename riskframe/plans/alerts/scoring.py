"""Five rule-based fraud signals, the daily alert queue built from them, and their evaluation against fraud labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    try_divide,
)

from riskframe.functions.values import null_to_false, matching_condition_names
from riskframe.operators.ranking import top_k_per_group
from riskframe.operators.relational import explode_rows
from riskframe.plans.features import signals
from riskframe.plans.features.verdicts import read_labels
from riskframe.sources.scratch import resolve_output_dir
from riskframe.sources.sinks import replace_table
from riskframe.sources.tables import PaymentTables, read_payment_tables, table_path

BURST_TRANSFERS = 3
SIGNALS = ("burst", "failed_login", "near_threshold", "new_device", "young_recipient")


def with_rule_signals(tables: PaymentTables) -> DataFrame:
    """Return the transfers with a boolean column for each of ``SIGNALS``. A signal with a missing input is false."""
    history = signals.build_sender_history(
        tables.transfers,
        ["txns_prior_1h", "failed_logins_prior_1h"],
        tables.login_events,
    )
    features = signals.with_recipient_age(
        signals.with_new_device(history.attach(), tables.transfers), tables.recipients
    )
    conditions = {
        "burst": col("txns_prior_1h") >= BURST_TRANSFERS,
        "failed_login": col("failed_logins_prior_1h") > 0,
        "near_threshold": signals.near_reporting_threshold(),
        "new_device": col("new_device"),
        "young_recipient": signals.young_recipient(),
    }
    return features.withColumns(
        {name: null_to_false(conditions[name]) for name in SIGNALS}
    )


def daily_rule_alert_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    capacity: int = 20,
    min_score: int = 2
) -> DataFrame:
    """Build each day's analyst review queue from the top ``capacity`` transfers by number of triggered signals.

    Ties are broken by descending amount. The output is partitioned by date and overwritten on every run.
    """
    tables = read_payment_tables(spark, data_dir)
    candidates = (
        with_rule_signals(tables)
        .dropna(subset="created_epoch")
        .withColumn("score", sum(col(name).cast("int") for name in SIGNALS))
        .filter(col("score") >= min_score)
    )
    order_columns = [desc("score"), desc_nulls_last("send_amount"), "transaction_id"]
    reasons = array_join(
        matching_condition_names({name: col(name) for name in SIGNALS}), ","
    )
    queue = top_k_per_group(
        candidates, "created_date", order_columns, capacity, "queue_rank"
    )
    queue = queue.select(
        "created_date",
        "queue_rank",
        "transaction_id",
        "score",
        reasons.alias("reasons"),
    )
    return replace_table(
        queue,
        table_path(resolve_output_dir(spark, output_dir), "rule_alerts"),
        "created_date",
    ).frame


def signal_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each signal's precision (hit rate), recall and lift on the labelled transfers."""
    tables = read_payment_tables(spark, data_dir)
    labelled_transfers = with_rule_signals(tables).join(
        read_labels(spark, data_dir), "transaction_id"
    )
    counts = explode_rows(
        {
            "signal_name": lit(name),
            "n_flagged": count_if(name),
            "n_flagged_fraud": count_if(col(name) & col("is_fraud")),
            "n_fraud": count_if("is_fraud"),
            "n_labelled": count("*"),
        }
        for name in SIGNALS
    )
    hit_rate = try_divide("n_flagged_fraud", "n_flagged")
    metrics = {
        "hit_rate": hit_rate,
        "fraud_recall": try_divide("n_flagged_fraud", "n_fraud"),
        "lift": try_divide(hit_rate, try_divide("n_fraud", "n_labelled")),
    }
    return (
        labelled_transfers.select(counts)
        .withColumns(metrics)
        .drop("n_fraud", "n_labelled")
    )
