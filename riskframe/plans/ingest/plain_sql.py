"""Reference SQL queries for the ingest jobs. The file readers are tested against Python's ``csv`` instead."""

from pyspark.sql.types import StringType

from riskframe.plans.plain_sql import MERGED_TABLES, TIMED_TABLES
from riskframe.schemas import PAYMENT_TABLES, TRANSFERS

_TRANSFER_COLUMNS = ", ".join(TRANSFERS.columns)

UPSERT_TRANSFERS = f"{MERGED_TABLES} SELECT {_TRANSFER_COLUMNS}, update_id FROM merged"

APPEND_TRANSFER_BATCHES = """
WITH RECURSIVE
offered AS (SELECT batch_no, transaction_id AS id, count(*) AS copies FROM transfer_updates GROUP BY ALL),
batches AS (
    SELECT batch_no, row_number() OVER (ORDER BY batch_no) AS turn, sum(copies)::BIGINT AS rows_offered,
           coalesce(sum(copies) FILTER (id IS NULL), 0)::BIGINT AS null_keys,
           count(id) FILTER (copies > 1) AS repeated_keys, list(id) AS ids,
           count(id) FILTER (id IN (SELECT transaction_id FROM transfers)) AS initial_keys
    FROM offered GROUP BY batch_no
),
decisions(turn, stored_keys, appended) AS (
    SELECT 0::BIGINT, 0::BIGINT, []::VARCHAR[]
    UNION ALL
    SELECT b.turn, b.initial_keys + len(list_intersect(b.ids, d.appended)) AS taken,
           if(b.null_keys + b.repeated_keys + taken = 0, d.appended || b.ids, d.appended)
    FROM decisions d JOIN batches b ON b.turn = d.turn + 1
)
SELECT batch_no, rows_offered, null_keys, repeated_keys, stored_keys,
       null_keys + repeated_keys + stored_keys = 0 AS accepted,
       (SELECT count(*) FROM transfers) + len(appended) AS table_rows
FROM batches JOIN decisions USING (turn)
"""

REWRITE_CHANGED_DAYS = f"""{MERGED_TABLES},
both_states AS (
    SELECT created_date, false AS is_after, NULL::DOUBLE AS amount,
           transaction_id IN (SELECT transaction_id FROM winners) AS touched
    FROM tx
    UNION ALL SELECT created_date, true, send_amount, update_id IS NOT NULL FROM merged
)
SELECT created_date, count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after,
       sum(amount) AS amount_after, bool_or(touched) AS rewritten
FROM both_states GROUP BY created_date
"""

DUPLICATE_TRANSFER_KEYS = f"""
SELECT transaction_id, count(*) AS copies, count(DISTINCT row({_TRANSFER_COLUMNS})) AS versions,
       bool_or(update_id IS NULL) AS already_stored
FROM (SELECT * FROM transfers UNION ALL BY NAME SELECT * FROM transfer_updates)
GROUP BY transaction_id HAVING count(*) > 1
"""

WRITE_ENTITY_TIMELINES = f"""{TIMED_TABLES}
SELECT layout, entity_id, count(*) AS n_rows, min(t) AS first_epoch, max(t) AS last_epoch
FROM (
    SELECT 'transfers_by_user' AS layout, user_id AS entity_id, t FROM tx
    UNION ALL SELECT 'transfers_by_recipient', recipient_id, t FROM tx
    UNION ALL SELECT 'logins_by_user', user_id, t FROM lg
)
GROUP BY ALL
"""

LOAD_INTO_DATABASE = "UNION ALL".join(f"""
    SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, count(*) AS n_rows,
           count({field.name}) AS n_filled,
           {f"coalesce(sum(length({field.name})), 0)" if field.dataType == StringType() else "NULL"}::BIGINT
               AS total_chars
    FROM {table.name}
    """ for table in PAYMENT_TABLES for field in table.schema)
