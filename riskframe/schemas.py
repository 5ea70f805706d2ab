"""Explicit schemas for the input tables. Schema inference is never used."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_INSTANT = TimestampType()


@dataclass(frozen=True)
class Table:
    """An input table definition: its schema, primary key and event-time column (an ISO 8601 string).

    ``alias`` is an alternative table name that exports and SQL queries may use.
    """

    name: str
    schema: StructType
    key: str | None = None
    time: str | None = None
    alias: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def epoch(self) -> str | None:
        """Name of the column that holds ``time`` as epoch seconds once the table is loaded."""
        return self.time and self.time.removesuffix("_ts") + "_epoch"

    def qualified(self, column: str) -> str:
        """Return the table-qualified column name used in reports."""
        return f"{self.name}.{column}"


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_TRANSFER_COLUMNS = {
    "transaction_id": _TEXT,
    "user_id": _TEXT,
    "recipient_id": _TEXT,
    "created_ts": _TEXT,
    "send_amount": _DOUBLE,
    "send_currency": _TEXT,
    "receive_amount": _DOUBLE,
    "receive_currency": _TEXT,
    "fx_rate": _DOUBLE,
    "fee_amount": _DOUBLE,
    "payment_method": _TEXT,
    "payout_method": _TEXT,
    "device_id": _TEXT,
    "ip_address": _TEXT,
    "status": _TEXT,
    "decline_reason": _TEXT,
}

USERS = Table(
    "users",
    _schema(
        user_id=_TEXT,
        signup_ts=_TEXT,
        residence_country=_TEXT,
        birth_year=_INT,
        kyc_level=_TEXT,
        kyc_verified_ts=_TEXT,
        signup_channel=_TEXT,
        phone_country=_TEXT,
    ),
    key="user_id",
    time="signup_ts",
)
RECIPIENTS = Table(
    "recipients",
    _schema(
        recipient_id=_TEXT,
        created_ts=_TEXT,
        receive_country=_TEXT,
        payout_method=_TEXT,
        account_masked=_TEXT,
    ),
    key="recipient_id",
    time="created_ts",
)
LOGIN_EVENTS = Table(
    "login_events",
    _schema(
        user_id=_TEXT,
        login_ts=_TEXT,
        device_id=_TEXT,
        ip_address=_TEXT,
        os=_TEXT,
        login_success=_INT,
        auth_method=_TEXT,
    ),
    time="login_ts",
)
TRANSFERS = Table(
    "transfers",
    _schema(**_TRANSFER_COLUMNS),
    key="transaction_id",
    time="created_ts",
    alias="transactions",
)
PAYMENT_TABLES = (USERS, RECIPIENTS, LOGIN_EVENTS, TRANSFERS)
EVENT_TABLES = (LOGIN_EVENTS, TRANSFERS)

TRANSFER_UPDATES = Table(
    "transfer_updates",
    _schema(update_id=_LONG, batch_no=_INT, delivered_at=_INSTANT, **_TRANSFER_COLUMNS),
    time="created_ts",
)
TRANSFER_FILES = Table(
    "transfer_files", _schema(file_id=_LONG, content=_TEXT), key="file_id"
)
FRAUD_LABELS = Table(
    "fraud_labels",
    _schema(transaction_id=_TEXT, is_fraud=BooleanType(), labelled_at=_INSTANT),
)
ALLOWED_VALUES = Table(
    "allowed_values", _schema(column_name=_TEXT, allowed_value=_TEXT)
)

SMS_MESSAGES = Table(
    "sms_messages", _schema(message_id=_LONG, v1=_TEXT, v2=_TEXT), key="message_id"
)
SMS_INBOX = Table(
    "sms_inbox", _schema(message_id=_LONG, received_at=_INSTANT, body=_TEXT)
)
SMS_FILES = Table(
    "sms_files", _schema(file_id=_LONG, content=BinaryType()), key="file_id"
)
