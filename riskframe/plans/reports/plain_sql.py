"""Plain SQL equivalents of the exact (non-approximate) reports."""

from riskframe.plans.features.plain_sql import LAST_LOGIN_ASOF
from riskframe.plans.plain_sql import TIMED_TABLES, prior_failures, prior_transfers

TRANSFER_LOOKUP = "SELECT transaction_id, send_amount FROM transfers WHERE transaction_id = 'T0000000777'"
IP_MISMATCH_REPORT = f"{LAST_LOGIN_ASOF} ORDER BY t NULLS LAST, transaction_id LIMIT 10"

TOP_VELOCITY = f"""{TIMED_TABLES}
SELECT transaction_id, user_id, created_ts, send_amount,
       {prior_transfers("count(*)", "user_id", 43200)} AS txns_prior_12h,
       {prior_transfers("sum(p.send_amount)", "user_id", 43200)} AS amount_sent_prior_12h
FROM tx x ORDER BY txns_prior_12h DESC, t NULLS LAST, transaction_id LIMIT 10
"""

TOP_FAILED_LOGINS = f"""{TIMED_TABLES}
SELECT transaction_id, user_id, created_ts, send_amount, {prior_failures(43200)} AS failed_logins_prior_12h
FROM tx x
ORDER BY failed_logins_prior_12h DESC, send_amount DESC NULLS FIRST, t NULLS LAST, transaction_id LIMIT 10
"""

ENRICH_TRANSFERS = """
SELECT transaction_id, user_id, recipient_id, x.created_ts, send_amount, send_currency, x.payout_method,
       status, signup_ts, residence_country, birth_year, kyc_level, receive_country,
       r.created_ts AS recipient_created_ts, r.payout_method AS recipient_payout_method
FROM transfers x JOIN users USING (user_id) JOIN recipients r USING (recipient_id)
"""

STAR_JOIN_CHECK = f"""
SELECT *, n_joined = n_transfers AS counts_match
FROM (
    SELECT (SELECT count(*) FROM users) AS n_users, (SELECT count(*) FROM recipients) AS n_recipients,
           (SELECT count(*) FROM login_events) AS n_logins, (SELECT count(*) FROM transfers) AS n_transfers,
           (SELECT count(*) FROM ({ENRICH_TRANSFERS})) AS n_joined
)
"""

SQL_CORRIDOR_REPORT = f"""{TIMED_TABLES}
SELECT strftime(moment, '%Y-%m') AS created_month, residence_country, receive_country, send_currency,
       count(*) AS n_transfers, count(*) FILTER (status = 'failed') AS n_failed,
       count(DISTINCT user_id) AS n_senders,
       sum(send_amount) FILTER (status = 'completed') AS amount_completed,
       sum(fee_amount) FILTER (status = 'completed') AS fees_completed
FROM tx LEFT JOIN users USING (user_id) LEFT JOIN recipients USING (recipient_id)
GROUP BY ALL
"""

ACTIVITY_BY_HOUR = f"""{TIMED_TABLES},
events AS (
    SELECT moment, ip_country, user_id, true AS sent, status = 'failed' AS failed FROM tx
    UNION ALL SELECT moment, ip_country, user_id, false, login_success = 0 FROM lg
)
SELECT strftime(moment, '%Y-%m-%d') AS event_date, hour(moment)::INT AS event_hour, ip_country,
       count(*) FILTER (sent) AS n_transfers, count(*) FILTER (sent AND failed) AS n_failed_transfers,
       count(*) FILTER (NOT sent) AS n_logins, count(*) FILTER (NOT sent AND failed) AS n_failed_logins,
       count(DISTINCT user_id) AS n_users
FROM events WHERE moment >= '2026-03-01' AND moment < '2026-04-01' GROUP BY ALL
"""

ACCOUNT_HISTORY = f"""{TIMED_TABLES},
layouts AS (
    SELECT 'transfers_by_user' AS layout, user_id AS entity_id, * FROM tx WHERE user_id IN ('U00000017', 'U00000042')
    UNION ALL BY NAME
    SELECT 'logins_by_user' AS layout, user_id AS entity_id, * FROM lg WHERE user_id IN ('U00000017', 'U00000042')
    UNION ALL BY NAME
    SELECT 'transfers_by_recipient' AS layout, recipient_id AS entity_id, * FROM tx WHERE recipient_id = 'R00000029'
)
SELECT layout, entity_id, rank() OVER (PARTITION BY layout, entity_id ORDER BY t NULLS LAST) AS time_rank,
       t AS epoch_seconds, transaction_id, user_id, recipient_id, send_amount, send_currency, status, device_id,
       ip_address, login_success
FROM layouts
"""
