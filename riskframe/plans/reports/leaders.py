"""Top-k transfer reports for individual risk signals. ``transaction_id`` is the final tiebreaker."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, broadcast, desc, desc_nulls_first

from riskframe.plans.features.signals import with_last_login
from riskframe.plans.features.single import transfers_with_sender_history
from riskframe.schemas import LOGIN_EVENTS, TRANSFERS
from riskframe.sources.scratch import materialize
from riskframe.sources.tables import read_table

_OUTPUT_COLUMNS = ("transaction_id", "user_id", "created_ts", "send_amount")


def top_velocity(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return the top ``k`` transfers by the sender's transfer count in the prior 12 hours."""
    feature_names = ["txns_prior_12h", "amount_sent_prior_12h"]
    sort_keys = [
        desc("txns_prior_12h"),
        asc_nulls_last("created_epoch"),
        "transaction_id",
    ]
    return (
        transfers_with_sender_history(spark, data_dir, feature_names)
        .orderBy(*sort_keys)
        .limit(k)
        .select(*_OUTPUT_COLUMNS, *feature_names)
    )


def top_failed_logins(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return the top ``k`` transfers by the sender's failed logins in the prior 12 hours, then by largest amount."""
    feature_name = "failed_logins_prior_12h"
    sort_keys = [
        desc(feature_name),
        desc_nulls_first("send_amount"),
        asc_nulls_last("created_epoch"),
        "transaction_id",
    ]
    return (
        transfers_with_sender_history(spark, data_dir, [feature_name])
        .orderBy(*sort_keys)
        .limit(k)
        .select(*_OUTPUT_COLUMNS, feature_name)
    )


def ip_mismatch_report(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Compare the IP country of each of the ``k`` earliest transfers with that of the sender's last login."""
    sort_keys = [asc_nulls_last("created_epoch"), "transaction_id"]
    # The sort order does not depend on logins, so apply the limit first and shuffle only those senders' logins.
    top_k_df = read_table(spark, data_dir, TRANSFERS).orderBy(*sort_keys).limit(k)
    earliest_transfers = materialize(
        top_k_df.select("transaction_id", "user_id", "created_epoch", "ip_country")
    )
    logins = read_table(spark, data_dir, LOGIN_EVENTS).join(
        broadcast(earliest_transfers), "user_id", "left_semi"
    )
    return (
        with_last_login(earliest_transfers, logins)
        .orderBy(*sort_keys)
        .limit(k)
        .drop("created_epoch")
    )
