"""Reference SQL queries for the feature jobs, with one correlated subquery per feature."""

from riskframe.plans.plain_sql import (
    IP_RESIDENCE_MISMATCH,
    MERGED_TABLES,
    NEW_DEVICE,
    RECIPIENT_AGE,
    TIMED_TABLES,
    prior_failures,
    prior_transfers,
)

_VELOCITY = f"""
    {prior_transfers("count(*)", "user_id", 3600)} AS txns_prior_1h,
    {prior_transfers("count(*)", "user_id", 43200)} AS txns_prior_12h,
    {prior_transfers("sum(p.send_amount)", "user_id", 3600)} AS amount_sent_prior_1h,
    {prior_transfers("sum(p.send_amount)", "user_id", 43200)} AS amount_sent_prior_12h"""
_FAILURES = f"""
    {prior_failures(3600)} AS failed_logins_prior_1h, {prior_failures(43200)} AS failed_logins_prior_12h"""
_PRIOR_AVERAGE = prior_transfers("avg(p.send_amount)", "user_id")
_AMOUNT_RATIO = f"send_amount / nullif({_PRIOR_AVERAGE}, 0) AS amount_vs_prior_avg"
_LAST_SUCCESS = "(SELECT max(l.t) FROM lg l WHERE l.user_id = x.user_id AND login_success = 1 AND l.t <= x.t)"
_RECIPIENT = f"""
    {RECIPIENT_AGE} AS recipient_age_seconds,
    {prior_transfers("count(*)", "recipient_id", 2592000)} AS recipient_txns_30d"""
_SENDERS = f"""{prior_transfers("count(DISTINCT p.user_id)", "recipient_id")} AS distinct_senders_to_date"""
_CONTEXT = f"""
    hour(moment)::INT AS created_hour, hour(moment) < 6 AS is_night,
    send_amount >= 900 AND send_amount < 1000 AS near_threshold,
    status IS NOT DISTINCT FROM 'failed' AS is_failed, {IP_RESIDENCE_MISMATCH} AS ip_residence_mismatch"""
_WITH_LAST_LOGIN = """tx x LEFT JOIN LATERAL (
    SELECT l.ip_country AS last_login_ip_country, l.login_ts AS last_login_ts FROM lg l
    WHERE l.user_id = x.user_id AND l.t <= x.t
    ORDER BY l.t DESC, l.ip_country DESC NULLS LAST, l.login_ts DESC LIMIT 1
) ON true"""

USER_VELOCITY = f"{TIMED_TABLES} SELECT transaction_id, {_VELOCITY} FROM tx x"
FAILED_LOGINS_BEFORE_TRANSFER = (
    f"{TIMED_TABLES} SELECT transaction_id, {_FAILURES} FROM tx x"
)
RECIPIENT_AGE_AND_VOLUME = (
    f"{TIMED_TABLES} SELECT transaction_id, {_RECIPIENT} FROM tx x"
)
DISTINCT_SENDERS_TO_DATE = f"{TIMED_TABLES} SELECT transaction_id, {_SENDERS} FROM tx x"
CONTEXT_FLAGS = f"{TIMED_TABLES} SELECT transaction_id, {_CONTEXT} FROM tx x"

AMOUNT_VS_PRIOR_AVERAGE = f"""{TIMED_TABLES}
SELECT transaction_id, {prior_transfers("count(p.send_amount)", "user_id")} AS n_prior,
       {_PRIOR_AVERAGE} AS prior_avg, {_AMOUNT_RATIO}
FROM tx x
"""

SECONDS_SINCE_LOGIN = f"""{TIMED_TABLES}
SELECT transaction_id, {_LAST_SUCCESS} AS last_success_epoch, t - {_LAST_SUCCESS} AS seconds_since_login
FROM tx x
"""

LAST_LOGIN_ASOF = f"""{TIMED_TABLES}
SELECT transaction_id, ip_country AS txn_ip_country, last_login_ip_country, last_login_ts,
       ip_country IS DISTINCT FROM last_login_ip_country AS ip_country_mismatch
FROM {_WITH_LAST_LOGIN}
"""

NEW_DEVICE_FLAG = f"""{TIMED_TABLES}
SELECT transaction_id,
       (SELECT min(p.t) FROM tx p WHERE p.user_id = x.user_id AND p.device_id = x.device_id AND p.t <= x.t)
           AS first_seen_epoch,
       {NEW_DEVICE} AS new_device
FROM tx x
"""

FRAUD_FEATURE_VIEW = f"""{TIMED_TABLES}
SELECT transaction_id, {_VELOCITY}, {_AMOUNT_RATIO}, {_FAILURES}, t - {_LAST_SUCCESS} AS seconds_since_login,
       {NEW_DEVICE} AS new_device, ip_country IS DISTINCT FROM last_login_ip_country AS ip_login_mismatch,
       {_RECIPIENT}, {_SENDERS}, {_CONTEXT}
FROM {_WITH_LAST_LOGIN}
"""

BACKFILL_FEATURES = f"""{TIMED_TABLES}
SELECT transaction_id, {prior_transfers("count(*)", "user_id", 43200)} AS txns_prior_12h, {_AMOUNT_RATIO},
       {NEW_DEVICE} AS new_device, {_SENDERS}
FROM tx x
WHERE created_date BETWEEN '2026-03-01' AND '2026-03-31'
"""

REFRESH_VELOCITY_AFTER_UPDATES = f"""{MERGED_TABLES},
earlier AS (
    SELECT transaction_id, {prior_transfers("count(*)", "user_id", 43200)} AS old_count,
           {prior_transfers("sum(p.send_amount)", "user_id", 43200)} AS old_amount
    FROM tx x
),
later AS (
    SELECT transaction_id, {prior_transfers("count(*)", "user_id", 43200, "merged")} AS new_count,
           {prior_transfers("sum(p.send_amount)", "user_id", 43200, "merged")} AS new_amount
    FROM merged x
)
SELECT transaction_id, old_count, new_count, old_amount, new_amount
FROM later LEFT JOIN earlier USING (transaction_id)
WHERE old_count IS DISTINCT FROM new_count
   OR (old_amount IS NULL) <> (new_amount IS NULL)
   OR abs(old_amount - new_amount) > 0.005
"""

USER_PROFILE_SNAPSHOT = f"""{TIMED_TABLES}
SELECT u.user_id, sent.*, attempts.*
FROM users u,
LATERAL (
    SELECT count(*) AS n_transfers, count(*) FILTER (moment >= '2026-05-02') AS txns_30d,
           avg(send_amount) AS avg_amount, count(DISTINCT recipient_id) AS n_recipients,
           count(DISTINCT device_id) AS n_devices, max(t) AS last_transfer_epoch
    FROM tx WHERE tx.user_id = u.user_id AND moment < '2026-06-01'
) sent,
LATERAL (
    SELECT count(*) FILTER (login_success = 0 AND moment >= '2026-05-02') AS failed_logins_30d,
           max(t) FILTER (login_success = 1) AS last_success_epoch
    FROM lg WHERE lg.user_id = u.user_id AND moment < '2026-06-01'
) attempts
"""
