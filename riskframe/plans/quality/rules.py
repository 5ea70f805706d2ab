"""Data quality rules for the payment tables, shared by the reports, quarantine job and feed monitor."""

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from riskframe.functions.times import latest_birth_year, parse_timestamp, seconds_early
from riskframe.operators import checks
from riskframe.schemas import LOGIN_EVENTS, RECIPIENTS, TRANSFERS, USERS, Table

# Default reference date for age calculations. Fixed so that reports are reproducible.
AS_OF = date(2026, 7, 1)
# Inclusive lower bounds for a plausible customer birth year and age.
EARLIEST_BIRTH_YEAR = 1930
MIN_AGE = 13

VERIFICATION_CHECK = "verified_before_signup"

# Columns that must not be null.
REQUIRED_COLUMNS = {
    USERS: ("user_id", "signup_ts", "residence_country", "kyc_level"),
    RECIPIENTS: ("recipient_id", "created_ts", "receive_country"),
    LOGIN_EVENTS: ("user_id", "login_ts", "device_id", "ip_address"),
    TRANSFERS: (
        "transaction_id",
        "user_id",
        "recipient_id",
        "send_amount",
        "fx_rate",
        "status",
    ),
}

# Columns expected to have low cardinality.
CATEGORICAL_COLUMNS = {
    USERS: ("kyc_level", "signup_channel"),
    RECIPIENTS: ("payout_method",),
    LOGIN_EVENTS: ("os", "auth_method", "login_success"),
    TRANSFERS: (
        "status",
        "decline_reason",
        "payment_method",
        "payout_method",
        "send_currency",
        "receive_currency",
    ),
}


class Relationship(NamedTuple):
    """A foreign key from ``child`` to the primary key of ``parent``.

    ``order_check``, if set, names the check that a child row does not predate its parent.
    """

    child: Table
    parent: Table
    order_check: str | None = None

    @property
    def name(self) -> str:
        return self.child.qualified(self.parent.key)

    def missing_keys(
        self, table_dfs: Mapping[Table, DataFrame], *extra_columns: Column
    ) -> DataFrame:
        return checks.missing_keys(
            table_dfs[self.child],
            table_dfs[self.parent],
            self.parent.key,
            *extra_columns
        )

    def early_children(self, table_dfs: Mapping[Table, DataFrame]) -> DataFrame:
        child, parent = self.child, self.parent
        return checks.find_children_before_parent(
            table_dfs[child], table_dfs[parent], parent.key, child.time, parent.time
        )


RELATIONSHIPS = (
    Relationship(TRANSFERS, USERS, "transfer_before_signup"),
    Relationship(TRANSFERS, RECIPIENTS, "transfer_before_recipient"),
    Relationship(LOGIN_EVENTS, USERS),
)


def amount_violations() -> dict[str, Column]:
    """Return out-of-range conditions for transfers, keyed by column. A zero fee is valid."""
    return {
        "send_amount": col("send_amount") <= 0,
        "receive_amount": col("receive_amount") <= 0,
        "fx_rate": col("fx_rate") <= 0,
        "fee_amount": col("fee_amount") < 0,
    }


def status_violations() -> dict[str, Column]:
    """Return conditions that flag transfers whose status and decline reason are inconsistent."""
    has_reason = col("decline_reason").isNotNull()
    return {
        "completed_with_reason": (col("status") == "completed") & has_reason,
        "failed_without_reason": (col("status") == "failed") & ~has_reason,
    }


def implausible_birth_year(as_of: date | None) -> Column:
    return ~col("birth_year").between(
        lit(EARLIEST_BIRTH_YEAR), latest_birth_year(as_of, MIN_AGE)
    )


def seconds_verified_early() -> Column:
    """Return the seconds by which KYC verification precedes signup, or null if it does not."""
    return seconds_early(
        parse_timestamp("kyc_verified_ts"), parse_timestamp("signup_ts")
    )
