"""Shared fraud feature definitions. Features are point-in-time: they use no events after the transfer.

Timestamps have one-second resolution and "prior" means strictly earlier, so transfers in the same second
are excluded from each other's history. All statuses are included, and no currency conversion is applied.
Inputs must include the derived columns from :func:`riskframe.sources.tables.with_derived_columns`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, try_divide, when

from riskframe.functions.times import DAY, HOUR, night_flag
from riskframe.functions.values import (
    any_of,
    null_to_false,
    near_threshold_flag,
    null_safe_mismatch,
)
from riskframe.operators.measures import (
    Attribute,
    Count,
    CountValues,
    LastTime,
    Latest,
    Mean,
    Measure,
    Sum,
)
from riskframe.operators.relational import project
from riskframe.operators.skew import repartition_by_size
from riskframe.operators.timeline import EventSource, History, asof_join

# Transfers at or above this amount must be reported; the margin sets how far below it counts as "near".
REPORTING_THRESHOLD = 1000.0
THRESHOLD_MARGIN = 0.1
# Card-testing fraud uses amounts below this.
TINY_AMOUNT = 10.0
YOUNG_RECIPIENT_SECONDS = 30 * DAY

SENDER_TRANSFER_MEASURES = {
    "txns_prior_1h": Count(seconds=HOUR),
    "txns_prior_12h": Count(seconds=12 * HOUR),
    "amount_sent_prior_1h": Sum("send_amount", seconds=HOUR),
    "amount_sent_prior_12h": Sum("send_amount", seconds=12 * HOUR),
    "n_prior": CountValues("send_amount"),
    "prior_avg": Mean("send_amount"),
}
SENDER_LOGIN_MEASURES = {
    "failed_logins_prior_1h": Count(where="failed", seconds=HOUR),
    "failed_logins_prior_12h": Count(where="failed", seconds=12 * HOUR),
    "last_failure_epoch": LastTime(where="failed", seconds=HOUR),
    # Inclusive, because a login and the resulting transfer can occur in the same second.
    "last_success_epoch": LastTime(where="succeeded", inclusive=True),
    "last_login_ip_country": Latest("ip_country", inclusive=True),
}
SENDER_ACCOUNT_MEASURES = {"residence_country": Attribute("residence_country")}
RECIPIENT_TRANSFER_MEASURES = {"recipient_txns_30d": Count(seconds=30 * DAY)}
RECIPIENT_SENDER_MEASURES = {"distinct_senders_to_date": Count()}
RECIPIENT_ACCOUNT_MEASURES = {"recipient_created_epoch": Attribute("created_epoch")}


def login_failed() -> Column:
    return col("login_success") == 0


def login_succeeded() -> Column:
    return col("login_success") == 1


def transfer_failed() -> Column:
    """Flag failed transfers. Only known after a transfer ends, so using it to score that transfer is data leakage."""
    return col("status").eqNullSafe("failed")


def build_sender_history(
    transfers: DataFrame,
    measure_names: Sequence[str],
    logins: DataFrame | None = None,
    users: DataFrame | None = None,
) -> History:
    """Build a single per-sender timeline for the requested transfer, login and account measures."""
    transfer_measures, login_measures, account_measures = _select_measures(
        measure_names,
        SENDER_TRANSFER_MEASURES,
        SENDER_LOGIN_MEASURES,
        SENDER_ACCOUNT_MEASURES,
    )
    extra_sources = []
    if login_measures:
        login_attempts = logins.withColumns(
            {"failed": login_failed(), "succeeded": login_succeeded()}
        )
        extra_sources.append(EventSource(login_attempts, "login_epoch", login_measures))
    if account_measures:
        extra_sources.append(EventSource(users, None, account_measures))
    return History(
        transfers, "user_id", "created_epoch", transfer_measures, extra_sources
    )


def build_recipient_history(
    transfers: DataFrame,
    measure_names: Sequence[str],
    recipients: DataFrame | None = None,
) -> History:
    """Build a per-recipient timeline for the requested measures. Senders are counted from their first payment."""
    transfer_measures, sender_measures, account_measures = _select_measures(
        measure_names,
        RECIPIENT_TRANSFER_MEASURES,
        RECIPIENT_SENDER_MEASURES,
        RECIPIENT_ACCOUNT_MEASURES,
    )
    extra_sources = []
    if sender_measures:
        extra_sources.append(
            EventSource(
                compute_first_seen(transfers, "recipient_id"),
                "first_seen_epoch",
                sender_measures,
            )
        )
    if account_measures:
        extra_sources.append(EventSource(recipients, None, account_measures))
    return History(
        transfers,
        "recipient_id",
        "created_epoch",
        transfer_measures,
        extra_sources,
        sized_by=[transfers],
    )


def compute_first_seen(transfers: DataFrame, entity_col: str) -> DataFrame:
    """Return the earliest transfer time per sender and ``entity_col`` value, such as a device or recipient."""
    grouped = transfers.dropna(subset=["user_id", entity_col]).groupBy(
        "user_id", entity_col
    )
    return grouped.agg(F.min("created_epoch").alias("first_seen_epoch"))


def with_new_device(df: DataFrame, transfers: DataFrame, n_rows: int = 0) -> DataFrame:
    """Add ``new_device``: true if the sender has no prior transfer from this device, null if any input is null.

    Pass an estimated row count as ``n_rows`` to keep the join's partitions small.
    """
    # Only rows at the first-seen time need to match, so time is in the join key, which reduces skew from hot devices.
    join_keys = ["user_id", "device_id", "created_epoch"]
    first_seen = (
        compute_first_seen(transfers, "device_id")
        .toDF(*join_keys)
        .withColumn("new_device", lit(True))
    )
    keys_not_null = ~any_of(*map(isnull, join_keys))
    df, first_seen = (
        repartition_by_size(side, join_keys, n_rows) for side in (df, first_seen)
    )
    return df.join(first_seen, join_keys, "left").withColumn(
        "new_device", when(keys_not_null, null_to_false("new_device"))
    )


def with_last_login(transfers: DataFrame, logins: DataFrame) -> DataFrame:
    """As-of join each transfer to the sender's latest login attempt, failed or not, and compare IP countries."""
    login_cols = {"last_login_ip_country": "ip_country", "last_login_ts": "login_ts"}
    return asof_join(
        transfers, logins, "user_id", "created_epoch", "login_epoch", login_cols
    ).select(
        "transaction_id",
        "created_epoch",
        col("ip_country").alias("txn_ip_country"),
        *login_cols,
        ip_login_mismatch().alias("ip_country_mismatch"),
    )


def with_residence_mismatch(df: DataFrame, users: DataFrame) -> DataFrame:
    """Flag rows whose IP country differs from the sender's residence country, which is null for unknown senders."""
    joined = df.join(users.select("user_id", "residence_country"), "user_id", "left")
    return joined.select(
        *df.columns, ip_residence_mismatch().alias("ip_residence_mismatch")
    )


def with_recipient_age(
    df: DataFrame, recipients: DataFrame, time: str = "created_epoch"
) -> DataFrame:
    """Add the recipient's account age in seconds, which is negative if the account was created after ``time``."""
    creation_times = project(
        recipients,
        {"recipient_id": "recipient_id", "recipient_created_epoch": "created_epoch"},
    )
    age = recipient_age(time).alias("recipient_age_seconds")
    return df.join(creation_times, "recipient_id", "left").select(*df.columns, age)


def amount_vs_prior_avg() -> Column:
    return try_divide("send_amount", "prior_avg")


def seconds_since_successful_login() -> Column:
    return col("created_epoch") - col("last_success_epoch")


def recipient_age(time: str = "created_epoch") -> Column:
    return col(time) - col("recipient_created_epoch")


def ip_residence_mismatch() -> Column:
    return null_safe_mismatch("ip_country", "residence_country")


def ip_login_mismatch() -> Column:
    return null_safe_mismatch("ip_country", "last_login_ip_country")


def near_reporting_threshold(
    threshold: float = REPORTING_THRESHOLD, margin: float = THRESHOLD_MARGIN
) -> Column:
    return near_threshold_flag("send_amount", threshold, margin)


def tiny_amount(upper_bound: float = TINY_AMOUNT) -> Column:
    return (col("send_amount") > 0) & (col("send_amount") < upper_bound)


def young_recipient() -> Column:
    return col("recipient_age_seconds").between(0, YOUNG_RECIPIENT_SECONDS)


def context(
    threshold: float = REPORTING_THRESHOLD, margin: float = THRESHOLD_MARGIN
) -> dict[str, Column]:
    """Return the flag expressions that depend only on the transfer's own columns."""
    return {
        "is_night": night_flag("created_hour"),
        "near_threshold": near_reporting_threshold(threshold, margin),
        "is_failed": transfer_failed(),
    }


def _select_measures(
    measure_names: Sequence[str], *measure_groups: Mapping[str, Measure]
) -> list[dict[str, Measure]]:
    unknown = set(measure_names).difference(*measure_groups)
    if unknown:
        raise ValueError(f"no such measure: {', '.join(sorted(unknown))}")
    return [
        {name: group[name] for name in measure_names if name in group}
        for group in measure_groups
    ]
