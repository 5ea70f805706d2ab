"""Shared CTEs and SQL fragments for the payment reference queries.

Each package's ``plain_sql`` module defines its jobs' expected results in DuckDB SQL, written for
clarity rather than scale. The tests compare every job with its reference query.
"""

# The CTEs tx, lg, us, rc and up add a parsed timestamp (`moment`) and epoch seconds (`t`) to the source tables.
TIMED_TABLES = """
WITH RECURSIVE
tx AS (
    SELECT *, try_cast(created_ts AS TIMESTAMP) AS moment, floor(epoch(moment))::BIGINT AS t,
           strftime(moment, '%Y-%m-%d') AS created_date, string_split(ip_address, '.')[1] AS ip_country
    FROM transfers
),
lg AS (
    SELECT *, try_cast(login_ts AS TIMESTAMP) AS moment, floor(epoch(moment))::BIGINT AS t,
           string_split(ip_address, '.')[1] AS ip_country
    FROM login_events
),
us AS (SELECT *, try_cast(signup_ts AS TIMESTAMP) AS moment, floor(epoch(moment))::BIGINT AS t FROM users),
rc AS (
    SELECT *, try_cast(created_ts AS TIMESTAMP) AS moment, floor(epoch(moment))::BIGINT AS t FROM recipients
),
up AS (
    SELECT *, try_cast(created_ts AS TIMESTAMP) AS moment, floor(epoch(moment))::BIGINT AS t,
           strftime(moment, '%Y-%m-%d') AS created_date
    FROM transfer_updates
)"""

# Adds the CTEs `winners` (the latest update per transfer) and `merged` (all transfers after upserting them).
MERGED_TABLES = f"""{TIMED_TABLES},
winners AS (
    SELECT * FROM up WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY update_id DESC) = 1
),
merged AS (SELECT * FROM winners UNION ALL BY NAME SELECT * FROM tx ANTI JOIN winners USING (transaction_id))"""

OUT_OF_RANGE = (
    "(send_amount <= 0 OR receive_amount <= 0 OR fx_rate <= 0 OR fee_amount < 0)"
)
STATUS_CONFLICT = """(
    status = 'completed' AND decline_reason IS NOT NULL OR status = 'failed' AND decline_reason IS NULL
)"""


def prior_transfers(
    agg_expr: str, key_col: str, lookback_seconds: int | None = None, table: str = "tx"
) -> str:
    """Build a correlated subquery over the transfers ``p`` that precede transfer ``x`` and match it on ``key_col``."""
    lookback_filter = (
        f" AND p.t >= x.t - {lookback_seconds}" if lookback_seconds else ""
    )
    return f"(SELECT {agg_expr} FROM {table} p WHERE p.{key_col} = x.{key_col} AND p.t < x.t{lookback_filter})"


def prior_failures(lookback_seconds: int, agg_expr: str = "count(*)") -> str:
    """Build a correlated subquery over the sender's failed logins ``l`` that precede transfer ``x``."""
    return f"""(
        SELECT {agg_expr} FROM lg l
        WHERE l.user_id = x.user_id AND l.login_success = 0 AND l.t BETWEEN x.t - {lookback_seconds} AND x.t - 1
    )"""


# Additional feature expressions for the transfer aliased as `x`.
NEW_DEVICE = """CASE WHEN x.user_id IS NOT NULL AND x.device_id IS NOT NULL AND x.t IS NOT NULL THEN
    NOT EXISTS (SELECT 1 FROM tx p WHERE p.user_id = x.user_id AND p.device_id = x.device_id AND p.t < x.t)
END"""
IP_RESIDENCE_MISMATCH = "(x.ip_country IS DISTINCT FROM (SELECT residence_country FROM us WHERE us.user_id = x.user_id))"
RECIPIENT_AGE = "(x.t - (SELECT rc.t FROM rc WHERE rc.recipient_id = x.recipient_id))"
