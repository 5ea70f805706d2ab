"""Jobs that each compute one feature group for all transfers. See ``signals`` for the conventions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskframe.operators.measures import FirstTime
from riskframe.operators.timeline import History
from riskframe.plans.features import signals
from riskframe.schemas import LOGIN_EVENTS, RECIPIENTS, TRANSFERS, USERS
from riskframe.sources.tables import read_table


def user_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sender's transfer count and total amount in the 1-hour and 12-hour windows before each transfer."""
    measure_names = [
        "txns_prior_1h",
        "txns_prior_12h",
        "amount_sent_prior_1h",
        "amount_sent_prior_12h",
    ]
    return transfers_with_sender_history(spark, data_dir, measure_names).select(
        "transaction_id", *measure_names
    )


def failed_logins_before_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sender's failed logins in the 1-hour and 12-hour windows before each transfer."""
    measure_names = ["failed_logins_prior_1h", "failed_logins_prior_12h"]
    return transfers_with_sender_history(spark, data_dir, measure_names).select(
        "transaction_id", *measure_names
    )


def amount_vs_prior_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each amount by the mean of all the sender's prior amounts; null if the mean is null or 0."""
    measure_names = ["n_prior", "prior_avg"]
    ratio = signals.amount_vs_prior_avg().alias("amount_vs_prior_avg")
    return transfers_with_sender_history(spark, data_dir, measure_names).select(
        "transaction_id", *measure_names, ratio
    )


def seconds_since_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds between the sender's last successful login and each transfer."""
    measure_names = ["last_success_epoch"]
    elapsed = signals.seconds_since_successful_login().alias("seconds_since_login")
    return transfers_with_sender_history(spark, data_dir, measure_names).select(
        "transaction_id", *measure_names, elapsed
    )


def last_login_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each transfer to the sender's latest login and flag IP country mismatches."""
    transfers = read_table(spark, data_dir, TRANSFERS)
    logins = read_table(spark, data_dir, LOGIN_EVENTS)
    return signals.with_last_login(transfers, logins).drop("created_epoch")


def new_device_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transfers from a device the sender has not sent from before, and add the pair's first-seen time."""
    transfers = read_table(spark, data_dir, TRANSFERS)
    measures = {"first_seen_epoch": FirstTime(inclusive=True)}
    enriched = History(
        transfers, ["user_id", "device_id"], "created_epoch", measures
    ).attach()
    is_new = col("created_epoch") == col("first_seen_epoch")
    return enriched.select(
        "transaction_id", "first_seen_epoch", is_new.alias("new_device")
    )


def recipient_age_and_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recipient's account age and prior 30-day transfer count for each transfer."""
    transfers = read_table(spark, data_dir, TRANSFERS)
    recipients = read_table(spark, data_dir, RECIPIENTS)
    history = signals.build_recipient_history(
        transfers, ["recipient_created_epoch", "recipient_txns_30d"], recipients
    )
    age = signals.recipient_age().alias("recipient_age_seconds")
    return history.attach().select("transaction_id", age, "recipient_txns_30d")


def distinct_senders_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact number of distinct senders who paid the recipient before each transfer."""
    transfers = read_table(spark, data_dir, TRANSFERS)
    enriched = signals.build_recipient_history(
        transfers, ["distinct_senders_to_date"]
    ).attach()
    return enriched.select("transaction_id", "distinct_senders_to_date")


def context_flags(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = signals.REPORTING_THRESHOLD,
    margin: float = signals.THRESHOLD_MARGIN,
) -> DataFrame:
    """Compute the night, near-threshold, failed-status and IP/residence mismatch flags for each transfer."""
    flags = signals.context(threshold, margin)
    transfers = read_table(spark, data_dir, TRANSFERS).withColumns(flags)
    flagged = signals.with_residence_mismatch(
        transfers, read_table(spark, data_dir, USERS)
    )
    return flagged.select(
        "transaction_id", "created_hour", *flags, "ip_residence_mismatch"
    )


def transfers_with_sender_history(
    spark: SparkSession, data_dir: str, measure_names: list[str]
) -> DataFrame:
    """Return all transfers enriched with the requested sender transfer and login measures."""
    transfers = read_table(spark, data_dir, TRANSFERS)
    needs_logins = any(name in signals.SENDER_LOGIN_MEASURES for name in measure_names)
    logins = read_table(spark, data_dir, LOGIN_EVENTS) if needs_logins else None
    return signals.build_sender_history(transfers, measure_names, logins).attach()
