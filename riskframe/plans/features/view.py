"""Build, write and read the feature table, which holds all features with one row per transfer."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.errors import DataError
from riskframe.operators.checks import enforce_primary_keys
from riskframe.operators.skew import shuffles_sized_for
from riskframe.plans.features import signals
from riskframe.schemas import RECIPIENTS, TRANSFERS, USERS
from riskframe.session import run_concurrently
from riskframe.sources.scratch import materialize, resolve_output_dir
from riskframe.sources.sinks import replace_by_date
from riskframe.sources.tables import (
    PaymentTables,
    is_loaded,
    read_payment_tables,
    table_path,
)

_SENDER_COUNTS = (
    "txns_prior_1h",
    "txns_prior_12h",
    "amount_sent_prior_1h",
    "amount_sent_prior_12h",
)
_FAILURE_COUNTS = ("failed_logins_prior_1h", "failed_logins_prior_12h")
_SENDER_ATTRIBUTES = (
    "prior_avg",
    "last_success_epoch",
    "last_login_ip_country",
    "residence_country",
)
_RECIPIENT_COUNTS = ("recipient_txns_30d", "distinct_senders_to_date")

FEATURES = (
    *_SENDER_COUNTS,
    "amount_vs_prior_avg",
    *_FAILURE_COUNTS,
    "seconds_since_login",
    "new_device",
    "ip_residence_mismatch",
    "ip_login_mismatch",
    "recipient_age_seconds",
    *_RECIPIENT_COUNTS,
    "created_hour",
    "is_night",
    "near_threshold",
    "is_failed",
)
# Denormalized into the feature table so that training and alerting avoid joining back to transfers.
TRANSFER_DETAIL_COLUMNS = ("user_id", "created_epoch", "send_amount")
# Transfer columns required to compute the features.
TRANSFER_INPUT_COLUMNS = (
    "transaction_id",
    *TRANSFER_DETAIL_COLUMNS,
    "recipient_id",
    "device_id",
    "ip_country",
    "created_hour",
    "status",
)


def read_feature_inputs(spark: SparkSession, data_dir: str) -> PaymentTables:
    """Read the inputs to :func:`build_feature_view`, materializing raw transfers to avoid reparsing on each scan."""
    tables = read_payment_tables(spark, data_dir)
    projected = tables.transfers.select(*TRANSFER_INPUT_COLUMNS)
    return tables._replace(
        transfers=(
            projected
            if is_loaded(spark, data_dir, TRANSFERS)
            else materialize(projected)
        )
    )


def build_feature_view(
    tables: PaymentTables, subset: DataFrame | None = None
) -> DataFrame:
    """Return ``TRANSFER_DETAIL_COLUMNS`` and ``FEATURES`` for each transfer, limited to ``subset`` if given.

    The transfers are shuffled three times: by device, by recipient and by sender. The step that adds the
    most columns runs last to keep the shuffled rows narrow.
    """
    users, recipients, logins, transfers = tables
    recipient_measures = [*_RECIPIENT_COUNTS, "recipient_created_epoch"]
    sender_measures = [*_SENDER_COUNTS, *_FAILURE_COUNTS, *_SENDER_ATTRIBUTES]

    histories = run_concurrently(
        transfers.sparkSession,
        lambda: signals.build_recipient_history(
            transfers, recipient_measures, recipients
        ),
        lambda: signals.build_sender_history(transfers, sender_measures, logins, users),
    )
    df = (transfers if subset is None else subset).withColumns(signals.context())
    df = signals.with_new_device(df, transfers, histories[0].estimated_rows)
    for history in histories:
        df = history.attach(df) if subset is None else history.attach_to_some(df)
    return features_from_measures(df)


def features_from_measures(df: DataFrame) -> DataFrame:
    """Derive the :func:`build_feature_view` columns from transfers with flags and sender and recipient measures."""
    derived_cols = {
        "amount_vs_prior_avg": signals.amount_vs_prior_avg(),
        "seconds_since_login": signals.seconds_since_successful_login(),
        "ip_login_mismatch": signals.ip_login_mismatch(),
        "ip_residence_mismatch": signals.ip_residence_mismatch(),
        "recipient_age_seconds": signals.recipient_age(),
    }
    return df.withColumns(derived_cols).select(
        "transaction_id", *TRANSFER_DETAIL_COLUMNS, *FEATURES
    )


def write_feature_table(tables: PaymentTables, output_dir: str) -> DataFrame:
    """Overwrite the date-partitioned feature table, validate its row count against transfers, and read it back."""
    spark = tables.transfers.sparkSession
    expected_rows = tables.transfers.count()
    with shuffles_sized_for(spark, expected_rows):
        features, _ = run_concurrently(
            spark,
            lambda: build_feature_view(tables),
            # Duplicate account keys would make the country or account age ambiguous.
            lambda: enforce_primary_keys(
                (tables.users, USERS.key), (tables.recipients, RECIPIENTS.key)
            ),
        )
        write_result = replace_by_date(
            features, table_path(output_dir, "features"), "created_epoch"
        )
    if write_result.rows != expected_rows:
        raise DataError(
            f"{expected_rows} transfers became {write_result.rows} feature rows"
        )
    return write_result.frame


def read_feature_table(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(output_dir, "features"))


def fraud_feature_view(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and write the point-in-time amount, velocity, device, login, recipient and context features."""
    features = write_feature_table(
        read_feature_inputs(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
    return features.select("transaction_id", *FEATURES)
