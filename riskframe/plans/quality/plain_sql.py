"""Plain SQL equivalents of the data quality jobs."""

from riskframe.plans.plain_sql import OUT_OF_RANGE, STATUS_CONFLICT, TIMED_TABLES
from riskframe.schemas import PAYMENT_TABLES

_CELLS = "\n    UNION ALL ".join(
    f"SELECT '{table.name}.{column}' AS subject, {column}::VARCHAR AS value FROM {table.name}"
    for table in PAYMENT_TABLES
    for column in table.columns
)

# Shared CTEs: `cells` unpivots every column of every table, `links` lists every foreign key reference,
# and `timings` compares every pair of timestamps that should be in chronological order.
_FACTS = f"""{TIMED_TABLES},
cells AS ({_CELLS}),
links AS (
    SELECT 'transfers.user_id' AS subject, tx.user_id AS id, tx.t, us.user_id IS NULL AS missing
    FROM tx LEFT JOIN us ON us.user_id = tx.user_id
    UNION ALL SELECT 'transfers.recipient_id', tx.recipient_id, tx.t, rc.recipient_id IS NULL
    FROM tx LEFT JOIN rc ON rc.recipient_id = tx.recipient_id
    UNION ALL SELECT 'login_events.user_id', lg.user_id, lg.t, us.user_id IS NULL
    FROM lg LEFT JOIN us ON us.user_id = lg.user_id
),
timings AS (
    SELECT 'verified_before_signup' AS subject, user_id AS row_id, user_id AS account_id,
           epoch_us(moment) - epoch_us(try_cast(kyc_verified_ts AS TIMESTAMP)) AS micros_early
    FROM us
    UNION ALL
    SELECT 'transfer_before_signup', transaction_id, user_id, epoch_us(us.moment) - epoch_us(tx.moment)
    FROM tx LEFT JOIN us USING (user_id)
    UNION ALL
    SELECT 'transfer_before_recipient', transaction_id, recipient_id,
           epoch_us(rc.moment) - epoch_us(tx.moment)
    FROM tx LEFT JOIN rc USING (recipient_id)
)"""

_NULLS = """
SELECT subject, count(*) - count(value) AS n FROM cells
WHERE subject IN (
    'users.user_id', 'users.signup_ts', 'users.residence_country', 'users.kyc_level',
    'recipients.recipient_id', 'recipients.created_ts', 'recipients.receive_country',
    'login_events.user_id', 'login_events.login_ts', 'login_events.device_id', 'login_events.ip_address',
    'transfers.transaction_id', 'transfers.user_id', 'transfers.recipient_id', 'transfers.send_amount',
    'transfers.fx_rate', 'transfers.status'
)
GROUP BY subject
"""
_VALUES = """
SELECT subject, value, count(*) AS n FROM cells
WHERE subject IN (
    'users.kyc_level', 'users.signup_channel', 'recipients.payout_method',
    'login_events.os', 'login_events.auth_method', 'login_events.login_success',
    'transfers.status', 'transfers.decline_reason', 'transfers.payment_method', 'transfers.payout_method',
    'transfers.send_currency', 'transfers.receive_currency'
)
GROUP BY subject, value
"""
_ORPHANS = "SELECT subject, count(*) FILTER (missing) AS n FROM links GROUP BY subject"

NULL_PROFILE = f"{_FACTS} {_NULLS}"
VALUE_FREQUENCIES = f"{_FACTS} {_VALUES}"
ORPHAN_COUNTS = f"{_FACTS} {_ORPHANS}"
TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table.name}' AS table_name, count(*) AS n FROM {table.name}"
    for table in PAYMENT_TABLES
)

RANGE_VIOLATIONS = """
SELECT subject, count(*) FILTER (broken) AS n
FROM (
    SELECT 'transfers.' || unnest(['send_amount', 'receive_amount', 'fx_rate', 'fee_amount']) AS subject,
           unnest([send_amount <= 0, receive_amount <= 0, fx_rate <= 0, fee_amount < 0]) AS broken
    FROM transfers
    UNION ALL SELECT 'users.birth_year', birth_year NOT BETWEEN 1930 AND 2013 FROM users
)
GROUP BY subject
"""

STATUS_CONSISTENCY = """
SELECT unnest(['completed_with_reason', 'failed_without_reason']) AS subject,
       unnest([
           count(decline_reason) FILTER (status = 'completed'),
           count(*) FILTER (status = 'failed') - count(decline_reason) FILTER (status = 'failed')
       ]) AS n
FROM transfers
"""

VALIDATE_PAYMENT_TABLES = f"""{_FACTS}
SELECT 'values' AS section, * FROM ({_VALUES})
UNION ALL SELECT 'rows', table_name, NULL, n FROM ({TABLE_ROW_COUNTS})
UNION ALL SELECT 'nulls', subject, NULL, n FROM ({_NULLS})
UNION ALL SELECT 'orphans', subject, NULL, n FROM ({_ORPHANS})
UNION ALL SELECT 'range', subject, NULL, n FROM ({RANGE_VIOLATIONS})
UNION ALL SELECT 'status', subject, NULL, n FROM ({STATUS_CONSISTENCY})
UNION ALL SELECT 'order', subject, NULL, count(*) FILTER (micros_early > 0) FROM timings GROUP BY subject
UNION ALL SELECT 'duplicates', subject, NULL, count(*) FILTER (copies > 1)
FROM (
    SELECT subject, value, count(*) AS copies FROM cells
    WHERE subject IN ('users.user_id', 'recipients.recipient_id', 'transfers.transaction_id') GROUP BY ALL
)
GROUP BY subject
"""

ORPHAN_KEYS = f"""{_FACTS}
SELECT subject AS relationship, id AS missing_id, count(*) AS n_rows, min(t) AS first_epoch,
       max(t) AS last_epoch
FROM links WHERE missing GROUP BY ALL
"""

TIME_ORDER_VIOLATIONS = f"""{_FACTS}
SELECT subject AS check_name, row_id, account_id, micros_early // 1000000 AS seconds_early
FROM timings WHERE micros_early > 0
"""

UNEXPECTED_CATEGORIES = f"""{_FACTS},
seen AS (
    SELECT subject AS column_name, value, count(*) AS n_rows,
           count(*) / sum(count(*)) OVER (PARTITION BY subject) AS row_share
    FROM cells WHERE subject IN (SELECT column_name FROM allowed_values) GROUP BY subject, value
)
SELECT s.*, (
    SELECT min(allowed_value) FROM allowed_values a
    WHERE a.column_name = s.column_name
      AND lower(trim(allowed_value, ' ' || chr(160))) = lower(trim(s.value, ' ' || chr(160)))
) AS suggestion
FROM seen s ANTI JOIN allowed_values v ON v.column_name = s.column_name AND v.allowed_value = s.value
WHERE s.value IS NOT NULL
"""

QUARANTINE_BAD_TRANSFERS = f"""{TIMED_TABLES}
SELECT transaction_id, concat_ws(
    ',',
    CASE WHEN tx.moment < rc.moment THEN 'before_recipient' END,
    CASE WHEN tx.moment < us.moment THEN 'before_signup' END,
    CASE WHEN tx.user_id IS NULL OR tx.recipient_id IS NULL OR send_amount IS NULL OR fx_rate IS NULL
              OR status IS NULL THEN 'missing_value' END,
    CASE WHEN {OUT_OF_RANGE} THEN 'out_of_range' END,
    CASE WHEN {STATUS_CONFLICT} THEN 'status_conflict' END,
    CASE WHEN rc.recipient_id IS NULL THEN 'unknown_recipient' END,
    CASE WHEN us.user_id IS NULL THEN 'unknown_user' END
) AS reasons, len(string_split(reasons, ','))::INT AS n_reasons
FROM tx LEFT JOIN us ON us.user_id = tx.user_id LEFT JOIN rc ON rc.recipient_id = tx.recipient_id
WHERE reasons <> ''
"""

DAILY_QUALITY_TREND = f"""{TIMED_TABLES},
dated AS (
    SELECT 'transfers' AS table_name, moment::DATE AS d, tx::VARCHAR AS whole, user_id, device_id, ip_address
    FROM tx
    UNION ALL SELECT 'login_events', moment::DATE, lg::VARCHAR, user_id, device_id, ip_address FROM lg
),
daily AS (
    SELECT table_name, d, count(*) AS n_rows, count(*) - count(DISTINCT whole) AS n_repeats,
           count(*) - count(us.user_id) AS n_unknown_user, count(*) - count(device_id) AS n_no_device,
           count(*) - count(ip_address) AS n_no_address
    FROM dated LEFT JOIN us ON us.user_id = dated.user_id GROUP BY ALL
)
SELECT * EXCLUDE (d), d::VARCHAR AS event_date,
       n_rows / (
           SELECT sum(p.n_rows) / 7 FROM daily p
           WHERE p.table_name = x.table_name AND p.d BETWEEN x.d - 7 AND x.d - 1
       ) AS rows_vs_prior_week
FROM daily x
"""

FX_RATE_OUTLIERS = f"""{TIMED_TABLES}
SELECT transaction_id, fx_rate,
       median(fx_rate) OVER (PARTITION BY created_date, send_currency, receive_currency) AS median_rate,
       fx_rate / median_rate AS rate_ratio
FROM tx
WHERE fx_rate > 0 AND t IS NOT NULL AND send_currency IS NOT NULL AND receive_currency IS NOT NULL
QUALIFY rate_ratio < 0.9 OR rate_ratio > 1.1
"""
