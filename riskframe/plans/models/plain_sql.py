"""DuckDB reference queries for the monitoring reports. See :mod:`riskframe.plans.plain_sql`."""

from riskframe.plans.features.plain_sql import FRAUD_FEATURE_VIEW
from riskframe.plans.plain_sql import TIMED_TABLES

FEATURE_DRIFT = f"""
WITH features AS ({FRAUD_FEATURE_VIEW}),
numbers AS (SELECT transaction_id, COLUMNS(* EXCLUDE (transaction_id))::DOUBLE FROM features),
cells AS (
    SELECT feature_name, CASE WHEN NOT isnan(number) THEN number END AS v,
           try_cast(created_ts AS TIMESTAMP) >= '2026-05-01' AS recent
    FROM (FROM numbers UNPIVOT INCLUDE NULLS (number FOR feature_name IN (COLUMNS(* EXCLUDE (transaction_id)))))
    JOIN transfers USING (transaction_id)
),
training AS (
    SELECT feature_name, list(v ORDER BY v) AS sorted FROM cells WHERE NOT recent AND v IS NOT NULL GROUP BY ALL
),
deciles AS (
    SELECT feature_name, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges FROM training
),
bins AS (
    SELECT feature_name,
           CASE WHEN v IS NULL OR regexp_matches(feature_name, '^(is|new|near|ip)_') THEN v
                ELSE coalesce(len([edge FOR edge IN edges IF v - edge > 1e-6]), 0) END AS bin,
           count(*) FILTER (NOT recent) AS train_rows, count(*) FILTER (recent) AS recent_rows
    FROM cells LEFT JOIN deciles USING (feature_name) GROUP BY ALL
),
shares AS (
    SELECT *, train_rows / nullif(sum(train_rows) OVER (PARTITION BY feature_name), 0) AS p,
           recent_rows / nullif(sum(recent_rows) OVER (PARTITION BY feature_name), 0) AS r
    FROM bins
)
SELECT feature_name, sum(train_rows)::BIGINT AS n_train, sum(recent_rows)::BIGINT AS n_recent,
       sum(p * (bin IS NULL)::INT) AS null_share_train, sum(r * (bin IS NULL)::INT) AS null_share_recent,
       sum((greatest(r, 1e-4) - greatest(p, 1e-4)) * ln(greatest(r, 1e-4) / greatest(p, 1e-4)))
           FILTER (p + r IS NOT NULL) AS psi,
       psi >= 0.1 AS drifted
FROM shares GROUP BY feature_name
"""

VERDICT_DELAYS = f"""{TIMED_TABLES},
verdicts AS (
    SELECT transaction_id, is_fraud, bool_or(is_fraud) OVER (PARTITION BY transaction_id) AS label,
           greatest(ceil((floor(epoch(labelled_at)) - t) / 86400), 0)::INT AS age
    FROM fraud_labels JOIN tx USING (transaction_id)
    WHERE is_fraud IS NOT NULL AND labelled_at IS NOT NULL AND t IS NOT NULL
),
labelled AS (
    SELECT label, min(age) AS first_age, min(age) FILTER (is_fraud = label) AS settled_age
    FROM verdicts GROUP BY transaction_id, label
),
ages AS (SELECT label, first_age AS age_days FROM labelled UNION SELECT label, settled_age FROM labelled)
SELECT label AS is_fraud, age_days, count(*) FILTER (first_age = age_days) AS n_first,
       count(*) FILTER (settled_age = age_days) AS n_settled,
       count(*) FILTER (settled_age <= age_days) / count(*) AS share_settled,
       count(*) FILTER (first_age <= age_days AND settled_age > age_days) AS n_wrong,
       share_settled >= 0.95 AS trusted
FROM ages JOIN labelled USING (label) GROUP BY label, age_days
"""
