"""Reference batch SQL for the expected output of each streaming job after all rows have arrived."""

from riskframe.plans.plain_sql import (
    MERGED_TABLES,
    OUT_OF_RANGE,
    STATUS_CONFLICT,
    TIMED_TABLES,
    prior_failures,
    prior_transfers,
)
from riskframe.plans.spam.plain_sql import SCORED_INBOX, training_ctes

STREAM_LOAD_LOGINS = (
    f"{TIMED_TABLES} SELECT * EXCLUDE (moment, t), t AS login_epoch FROM lg"
)

STREAM_FAILED_LOGIN_WINDOWS = f"""{TIMED_TABLES}
SELECT user_id, window_start, count(*) AS n_attempts, count(*) FILTER (login_success = 0) AS n_failed,
       count(*) FILTER (login_success = 1) AS n_succeeded
FROM (SELECT *, (floor(t / 900)::BIGINT - unnest(range(4))) * 900 AS window_start FROM lg)
WHERE user_id IS NOT NULL AND t IS NOT NULL GROUP BY ALL HAVING n_failed >= 3
"""

STREAM_LOGIN_SESSIONS = f"""{TIMED_TABLES},
paused AS (
    SELECT *, t - lag(t) OVER (PARTITION BY user_id, device_id ORDER BY t) AS pause
    FROM lg WHERE user_id IS NOT NULL AND device_id IS NOT NULL AND t IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id, device_id ORDER BY t) AS run
    FROM paused
)
SELECT user_id, device_id, min(t) AS start_epoch, max(t) AS end_epoch, count(*) AS n_attempts,
       count(*) FILTER (login_success = 0) AS n_failed,
       min(t) FILTER (login_success = 1) AS first_success_epoch
FROM numbered GROUP BY user_id, device_id, run
"""

STREAM_UPSERT_TRANSFERS = f"""{MERGED_TABLES}
SELECT transaction_id, update_id,
       (SELECT count(DISTINCT up.update_id) FROM up WHERE up.transaction_id = w.transaction_id) AS n_versions,
       user_id, recipient_id, t AS created_epoch, send_amount, status, decline_reason
FROM winners w
"""

STREAM_FEED_QUALITY = f"""{TIMED_TABLES}
SELECT floor(delivered / 3600)::BIGINT * 3600 AS hour_epoch, count(*) AS n_rows,
       count(DISTINCT update_id) AS n_updates,
       count(DISTINCT update_id) FILTER (transaction_id IS NULL) AS n_no_key,
       count(DISTINCT update_id) FILTER (t IS NULL) AS n_no_time,
       count(DISTINCT update_id) FILTER (delivered - t > 86400) AS n_late,
       count(DISTINCT update_id) FILTER ({OUT_OF_RANGE}) AS n_out_of_range,
       count(DISTINCT update_id) FILTER ({STATUS_CONFLICT}) AS n_status_conflict
FROM (SELECT *, floor(epoch_us(delivered_at) / 1000000)::BIGINT AS delivered FROM up)
GROUP BY hour_epoch
"""

STREAM_VELOCITY_ALERTS = f"""{TIMED_TABLES}
SELECT *
FROM (
    SELECT transaction_id, user_id, t AS created_epoch,
           {prior_transfers("count(*)", "user_id", 3600)} AS txns_prior_1h,
           {prior_transfers("sum(p.send_amount)", "user_id", 3600)} AS amount_sent_prior_1h
    FROM tx x
)
WHERE txns_prior_1h >= 5
"""

STREAM_FAILED_LOGIN_MATCHES = f"""{TIMED_TABLES}
SELECT *
FROM (
    SELECT transaction_id, user_id, {prior_failures(3600)} AS failed_logins_prior_1h,
           {prior_failures(3600, "max(l.t)")} AS last_failure_epoch
    FROM tx x
)
WHERE failed_logins_prior_1h > 0
"""

STREAM_RECIPIENT_SENDERS = f"""{TIMED_TABLES}
SELECT recipient_id, count(*) AS n_senders, sum(n)::BIGINT AS n_transfers, min(since) AS first_epoch,
       list(since ORDER BY since)[5] AS fifth_sender_epoch
FROM (
    SELECT recipient_id, user_id, count(*) AS n, min(t) AS since FROM tx
    WHERE recipient_id IS NOT NULL AND user_id IS NOT NULL AND t IS NOT NULL GROUP BY ALL
)
GROUP BY recipient_id HAVING count(*) >= 5
"""

STREAM_ROUTE_INBOX = f"""{SCORED_INBOX}
SELECT message_id, spam_score, non_spam_score, if(predicted_spam, 'spam', 'inbox') AS folder FROM scored
"""

STREAM_WORD_MODEL = f"""{training_ctes("SELECT *, 0 AS model_no FROM messages")}
SELECT word, spam_count, non_spam_count, spam_prob, non_spam_prob, spam_prior
FROM model JOIN priors USING (model_no)
"""
