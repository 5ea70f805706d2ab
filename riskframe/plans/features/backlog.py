"""Incremental features for new and updated transfers, without rescanning the full history for every batch.

Stored transfers with no pending update are "settled": like the logins, they do not change between batches,
so their contribution to each update's features is computed once. Transfers with a pending update are "open".
Each batch aggregates only the open transfers, after applying its changes, and adds the two partial results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, try_divide

from riskframe.functions.values import null_to_false
from riskframe.operators.measures import Count, Sum
from riskframe.operators.relational import join_aggregate, union_by_name
from riskframe.operators.timeline import EventSource, History
from riskframe.plans.features import signals
from riskframe.plans.features.view import TRANSFER_INPUT_COLUMNS, features_from_measures
from riskframe.schemas import TRANSFERS
from riskframe.session import run_concurrently
from riskframe.sources.scratch import Staged
from riskframe.sources.tables import PaymentTables, with_derived_columns

_KEY = TRANSFERS.key
_TIME = "created_epoch"
_FIRST = "first_seen_epoch"
_PAIR_KEYS = ["user_id", "recipient_id"]
# Averages are not additive across sets of transfers, so track the sum and count instead.
_ADDITIVE_SENDER_MEASURES = {
    name: measure
    for name, measure in signals.SENDER_TRANSFER_MEASURES.items()
    if name != "prior_avg"
}
_ADDITIVE_SENDER_MEASURES["prior_total"] = Sum("send_amount")
_ADDITIVE_MEASURES = [
    *_ADDITIVE_SENDER_MEASURES,
    *signals.RECIPIENT_TRANSFER_MEASURES,
    *signals.RECIPIENT_SENDER_MEASURES,
]
_STATIC_MEASURES = [
    *signals.SENDER_LOGIN_MEASURES,
    *signals.SENDER_ACCOUNT_MEASURES,
    *signals.RECIPIENT_ACCOUNT_MEASURES,
]


class Backlog:
    """Precomputed history for pending ``updates`` to ``stored_transfers``. Use as a context manager.

    Both DataFrames contain raw transfer columns. Accounts and logins come from ``tables``.
    """

    def __init__(
        self, stored_transfers: DataFrame, updates: DataFrame, tables: PaymentTables
    ) -> None:
        updates = with_derived_columns(updates.dropna(subset=_KEY), TRANSFERS)
        update_keys = updates.select(_KEY, lit(True).alias("is_open")).distinct()
        flagged_transfers = (
            with_derived_columns(stored_transfers, TRANSFERS)
            .select(*TRANSFER_INPUT_COLUMNS)
            .join(update_keys, _KEY, "left")
        )
        with (
            Staged(
                updates.select(_moment()).select("_moment.*").distinct()
            ) as lookup_keys,
            Staged(
                flagged_transfers.withColumn("is_open", null_to_false("is_open"))
            ) as transfers,
        ):
            settled_transfers = transfers.frame.filter("NOT is_open")
            open_transfers = transfers.frame.filter("is_open")
            affected_pairs = union_by_name(
                [
                    lookup_keys.frame.select(*_PAIR_KEYS),
                    open_transfers.select(*_PAIR_KEYS),
                ]
            ).distinct()
            self._settled, self._settled_pairs, self._open = run_concurrently(
                stored_transfers.sparkSession,
                lambda: Staged(
                    _compute_settled_measures(
                        lookup_keys.frame, tables._replace(transfers=settled_transfers)
                    )
                ),
                lambda: Staged(
                    signals.compute_first_seen(settled_transfers, "recipient_id").join(
                        affected_pairs, _PAIR_KEYS, "left_semi"
                    )
                ),
                lambda: Staged(open_transfers.select(*TRANSFER_INPUT_COLUMNS)),
            )

    def __enter__(self) -> "Backlog":
        return self

    def __exit__(self, *_: object) -> None:
        for staged in (self._settled, self._settled_pairs, self._open):
            staged.discard()

    def apply(self, batch_df: DataFrame) -> DataFrame:
        """Upsert a batch of the pending updates and return its feature view rows, computed over the updated table.

        ``batch_df`` must have one row per key and include derived columns. The result is valid until the next call.
        """
        batch_df = batch_df.select(*TRANSFER_INPUT_COLUMNS)
        with self._open as previous_open:
            self._open = Staged(
                union_by_name(
                    [previous_open.frame.join(batch_df, _KEY, "left_anti"), batch_df]
                ).hint("rebalance")
            )
        df = _compute_open_measures(
            batch_df, self._open.frame, self._settled_pairs.frame
        )
        df = df.select("*", _moment()).join(self._settled.frame, "_moment")
        settled = col("_settled")
        merged_measures = {
            name: coalesce(settled[name] + col(name), settled[name], name)
            for name in _ADDITIVE_MEASURES
        }
        merged_measures |= {name: settled[name] for name in _STATIC_MEASURES}
        merged_measures["new_device"] = col("new_device") & ~settled["known_device"]
        df = df.withColumns(merged_measures | signals.context())
        return features_from_measures(
            df.withColumn("prior_avg", try_divide("prior_total", "n_prior"))
        )


def _moment() -> Column:
    """Build a join key from the columns that determine an update's settled measures.

    Wrapping them in a struct makes the join null-safe.
    """
    return struct(_KEY, *_PAIR_KEYS, "device_id", _TIME).alias("_moment")


def _compute_settled_measures(
    lookup_keys: DataFrame, tables: PaymentTables
) -> DataFrame:
    """Compute point-in-time measures over accounts, logins and settled transfers for each lookup key."""
    users, recipients, logins, transfers = tables
    login_attempts = logins.withColumns(
        {"failed": signals.login_failed(), "succeeded": signals.login_succeeded()}
    )
    recipient_sources = [
        EventSource(transfers, _TIME, signals.RECIPIENT_TRANSFER_MEASURES),
        EventSource(
            signals.compute_first_seen(transfers, "recipient_id"),
            _FIRST,
            signals.RECIPIENT_SENDER_MEASURES,
        ),
        EventSource(recipients, None, signals.RECIPIENT_ACCOUNT_MEASURES),
    ]
    sender_sources = [
        EventSource(transfers, _TIME, _ADDITIVE_SENDER_MEASURES),
        EventSource(login_attempts, "login_epoch", signals.SENDER_LOGIN_MEASURES),
        EventSource(users, None, signals.SENDER_ACCOUNT_MEASURES),
    ]
    df = join_aggregate(
        lookup_keys,
        signals.compute_first_seen(transfers, "device_id"),
        ["user_id", "device_id"],
        "left",
    )
    df = df.withColumn("known_device", null_to_false(col(_FIRST) < col(_TIME))).drop(
        _FIRST
    )
    for history in run_concurrently(
        lookup_keys.sparkSession,
        lambda: History(
            lookup_keys,
            "recipient_id",
            _TIME,
            others=recipient_sources,
            sized_by=[transfers],
            sparse=True,
        ),
        lambda: History(
            lookup_keys, "user_id", _TIME, others=sender_sources, sparse=True
        ),
    ):
        df = history.attach(df)
    return df.select(
        _moment(),
        struct(*_ADDITIVE_MEASURES, *_STATIC_MEASURES, "known_device").alias(
            "_settled"
        ),
    )


def _compute_open_measures(
    batch_df: DataFrame, transfers: DataFrame, settled_pairs: DataFrame
) -> DataFrame:
    """Add measures over the open ``transfers`` to ``batch_df``, which must be a subset of them."""
    first_seen = signals.compute_first_seen(transfers, "recipient_id")
    # A sender in both sets is double-counted from the later of their first open and first settled payments.
    overlapping_pairs = first_seen.join(
        settled_pairs.withColumnRenamed(_FIRST, "_first_settled"), _PAIR_KEYS
    ).dropna()
    sender_count_sources = [
        EventSource(first_seen, _FIRST, signals.RECIPIENT_SENDER_MEASURES),
        EventSource(
            overlapping_pairs.withColumn(_FIRST, greatest(_FIRST, "_first_settled")),
            _FIRST,
            {"_in_both": Count()},
        ),
    ]
    histories = run_concurrently(
        batch_df.sparkSession,
        lambda: History(
            transfers,
            "recipient_id",
            _TIME,
            signals.RECIPIENT_TRANSFER_MEASURES,
            sender_count_sources,
            sized_by=[transfers],
        ),
        lambda: History(transfers, "user_id", _TIME, _ADDITIVE_SENDER_MEASURES),
    )
    df = signals.with_new_device(batch_df, transfers, histories[0].estimated_rows)
    for history in histories:
        df = history.attach_to_some(df)
    return df.withColumn(
        "distinct_senders_to_date", col("distinct_senders_to_date") - col("_in_both")
    )
