"""Reference SQL queries for the alert jobs."""

from riskframe.plans.plain_sql import (
    IP_RESIDENCE_MISMATCH,
    NEW_DEVICE,
    RECIPIENT_AGE,
    TIMED_TABLES,
    prior_failures,
    prior_transfers,
)

ACCOUNT_TAKEOVER_ALERTS = f"""{TIMED_TABLES}
SELECT *
FROM (
    SELECT transaction_id, user_id, {prior_failures(3600)} AS failed_logins_prior_1h,
           coalesce({NEW_DEVICE}, false) AS new_device, {IP_RESIDENCE_MISMATCH} AS ip_residence_mismatch
    FROM tx x
)
WHERE failed_logins_prior_1h >= 3 AND (new_device OR ip_residence_mismatch)
"""

CARD_TESTING_BURSTS = f"""{TIMED_TABLES},
tiny AS (
    SELECT *, t - lag(t) OVER (PARTITION BY user_id ORDER BY t) AS pause
    FROM tx WHERE user_id IS NOT NULL AND t IS NOT NULL AND send_amount > 0 AND send_amount < 10
),
numbered AS (SELECT *, count(*) FILTER (pause > 300) OVER (PARTITION BY user_id ORDER BY t) AS run FROM tiny)
SELECT user_id, min(t) AS start_epoch, max(t) AS end_epoch, count(*) AS n_transfers,
       count(*) FILTER (status = 'failed') AS n_failed, sum(send_amount) AS total_amount
FROM numbered GROUP BY user_id, run HAVING count(*) >= 5
"""

STRUCTURING_ALERTS = f"""{TIMED_TABLES},
near AS (SELECT * FROM tx WHERE send_amount >= 900 AND send_amount < 1000)
SELECT x.transaction_id, x.user_id, count(*) AS n_near, sum(p.send_amount) AS total_amount,
       count(DISTINCT p.recipient_id) AS n_recipients, min(p.t) AS first_epoch
FROM near x JOIN near p ON p.user_id = x.user_id AND p.t BETWEEN x.t - 86400 AND x.t
GROUP BY ALL HAVING count(*) >= 3
"""

MULE_RECIPIENTS = f"""{TIMED_TABLES},
paid AS (SELECT DISTINCT recipient_id, user_id, t FROM tx WHERE user_id IS NOT NULL AND t IS NOT NULL),
weeks AS (
    SELECT x.recipient_id, x.t, count(DISTINCT p.user_id) AS senders
    FROM paid x JOIN paid p ON p.recipient_id = x.recipient_id AND p.t BETWEEN x.t - 604800 AND x.t
    GROUP BY ALL
)
SELECT recipient_id, senders AS peak_senders, t AS peak_epoch,
       (SELECT count(DISTINCT user_id) FROM paid p WHERE p.recipient_id = x.recipient_id) AS total_senders,
       {RECIPIENT_AGE} AS age_at_peak_seconds
FROM weeks x WHERE senders >= 5
QUALIFY row_number() OVER (PARTITION BY recipient_id ORDER BY senders DESC, t) = 1
"""

CREDENTIAL_STUFFING_ADDRESSES = f"""{TIMED_TABLES}
SELECT ip_address, floor(t / 3600)::BIGINT * 3600 AS hour_epoch, count(*) AS n_attempts,
       count(*) FILTER (login_success = 0) AS n_failed,
       count(DISTINCT user_id) FILTER (login_success = 0) AS users_failed,
       count(DISTINCT user_id) FILTER (login_success = 1) AS users_entered
FROM lg WHERE ip_address IS NOT NULL AND user_id IS NOT NULL AND t IS NOT NULL
GROUP BY ALL HAVING users_failed >= 5
"""

LOGIN_COUNTRY_HOPS = f"""{TIMED_TABLES},
entries AS (
    SELECT DISTINCT user_id, t, ip_country FROM lg
    WHERE login_success = 1 AND user_id IS NOT NULL AND t IS NOT NULL AND ip_country IS NOT NULL
)
SELECT user_id, lag(t) OVER w AS from_epoch, lag(ip_country) OVER w AS from_country, t AS to_epoch,
       ip_country AS to_country
FROM entries WINDOW w AS (PARTITION BY user_id ORDER BY t, ip_country)
QUALIFY from_country <> to_country AND to_epoch - from_epoch <= 3600
"""

# The `signals` CTE has five rows per transfer, one per signal, indicating whether it fired.
_SIGNALS = f"""{TIMED_TABLES},
tested AS (
    SELECT transaction_id, created_date, send_amount, [
        {prior_transfers("count(*)", "user_id", 3600)} >= 3,
        {prior_failures(3600)} > 0,
        send_amount >= 900 AND send_amount < 1000,
        {NEW_DEVICE},
        {RECIPIENT_AGE} BETWEEN 0 AND 2592000
    ] AS outcomes
    FROM tx x
),
signals AS (
    SELECT *, unnest(outcomes) AS fired,
           unnest(['burst', 'failed_login', 'near_threshold', 'new_device', 'young_recipient']) AS signal_name
    FROM tested
)"""

DAILY_RULE_ALERT_QUEUE = f"""{_SIGNALS},
scored AS (
    SELECT created_date, transaction_id, send_amount, count(*)::INT AS score,
           string_agg(signal_name, ',' ORDER BY signal_name) AS reasons
    FROM signals WHERE fired AND created_date IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
)
SELECT created_date, (row_number() OVER w)::INT AS queue_rank, transaction_id, score, reasons
FROM scored
WINDOW w AS (PARTITION BY created_date ORDER BY score DESC, send_amount DESC NULLS LAST, transaction_id)
QUALIFY queue_rank <= 20
"""

SIGNAL_LIFT = f"""{_SIGNALS},
verdicts AS (
    SELECT transaction_id, bool_or(is_fraud) AS fraud FROM fraud_labels
    WHERE is_fraud IS NOT NULL GROUP BY ALL
)
SELECT signal_name, count(*) FILTER (fired AND fraud IS NOT NULL) AS n_flagged,
       count(*) FILTER (fired AND fraud) AS n_flagged_fraud,
       n_flagged_fraud / nullif(n_flagged, 0) AS hit_rate,
       n_flagged_fraud / nullif(count(*) FILTER (fraud), 0) AS fraud_recall,
       hit_rate / nullif(avg(fraud::INT), 0) AS lift
FROM signals LEFT JOIN verdicts USING (transaction_id) GROUP BY signal_name
"""
