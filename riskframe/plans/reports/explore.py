"""Jobs for exploring the payment tables: previews, joins, lookups and ad hoc SQL."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskframe.operators.checks import combine_counts, join_cardinality, row_count
from riskframe.operators.relational import (
    alias_columns,
    point_lookup,
    preview_as_json,
    union_by_name,
)
from riskframe.schemas import TRANSFERS
from riskframe.sources.tables import PaymentTables, read_payment_tables, read_raw

log = logging.getLogger(__name__)

PREVIEW_ROWS = {"users": 5, "recipients": 5, "login_events": 5, "transfers": 2}

# Join senders before recipients. If senders were joined last, the distinct sender count would reuse that
# join's partitioning, which would prevent Spark from splitting skewed sender partitions.
CORRIDOR_REPORT = """
    SELECT substring(t.created_date, 1, 7) AS created_month,
           u.residence_country,
           r.receive_country,
           t.send_currency,
           count(*) AS n_transfers,
           count_if(t.status = 'failed') AS n_failed,
           count(DISTINCT t.user_id) AS n_senders,
           sum(CASE WHEN t.status = 'completed' THEN t.send_amount END) AS amount_completed,
           sum(CASE WHEN t.status = 'completed' THEN t.fee_amount END) AS fees_completed
    FROM transfers AS t
    LEFT JOIN users AS u USING (user_id)
    LEFT JOIN recipients AS r USING (recipient_id)
    GROUP BY ALL
"""


def with_account_details(tables: PaymentTables) -> DataFrame:
    """Join sender and recipient attributes to transfers, dropping transfers where either is unmatched."""
    transfer_columns = [
        "transaction_id",
        "user_id",
        "recipient_id",
        "created_ts",
        "send_amount",
        "send_currency",
        "payout_method",
        "status",
    ]
    sender_columns = ["signup_ts", "residence_country", "birth_year", "kyc_level"]
    recipient_columns = {
        "receive_country": "receive_country",
        "recipient_created_ts": "created_ts",
        "recipient_payout_method": "payout_method",
    }
    return (
        tables.transfers.join(
            tables.users.select("user_id", *sender_columns), "user_id"
        )
        .join(
            tables.recipients.select("recipient_id", *alias_columns(recipient_columns)),
            "recipient_id",
        )
        .select(*transfer_columns, *sender_columns, *recipient_columns)
    )


def enrich_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich transfers with sender and recipient attributes, dropping transfers with an unmatched account."""
    return with_account_details(read_payment_tables(spark, data_dir))


def preview_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a few rows of each payment table as JSON."""
    tables = read_payment_tables(spark, data_dir).by_name()
    return union_by_name(
        preview_as_json(tables[name], row_limit).select(
            lit(name).alias("table_name"), "row"
        )
        for name, row_limit in PREVIEW_ROWS.items()
    )


def star_join_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log a preview of the tables and check that joining users and recipients preserves the transfer row count."""
    for table_name, row in preview_tables(spark, data_dir).collect():
        log.info("%s: %s", table_name, row)
    tables = read_payment_tables(spark, data_dir)
    dimensions_by_key = {"user_id": tables.users, "recipient_id": tables.recipients}
    counts = combine_counts(
        {
            "n_users": row_count(tables.users),
            "n_recipients": row_count(tables.recipients),
            "n_logins": row_count(tables.login_events),
            "n_transfers": row_count(tables.transfers),
            "n_joined": join_cardinality(tables.transfers, dimensions_by_key),
        }
    )
    return counts.withColumn("counts_match", col("n_joined") == col("n_transfers"))


def transfer_lookup(
    spark: SparkSession, data_dir: str, *, transaction_id: str = "T0000000777"
) -> DataFrame:
    """Look up a transfer's send amount by ID. Return an empty DataFrame if the ID is not found."""
    transfers = read_raw(spark, data_dir, TRANSFERS)
    return point_lookup(
        transfers, "transaction_id", transaction_id, ["transaction_id", "send_amount"]
    )


def query_tables(spark: SparkSession, data_dir: str, *, sql: str) -> DataFrame:
    """Register the payment tables, including derived columns, as temp views and run a Spark SQL query.

    Each view is named after its table. ``transactions`` is an alias for ``transfers``.
    """
    for table, df in read_payment_tables(spark, data_dir).by_table().items():
        for view_name in filter(None, (table.name, table.alias)):
            df.createOrReplaceTempView(view_name)
    return spark.sql(sql)


def sql_corridor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly volume, failures and fees per country pair and send currency."""
    return query_tables(spark, data_dir, sql=CORRIDOR_REPORT)
