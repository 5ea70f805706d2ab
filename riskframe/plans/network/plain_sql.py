"""Reference SQL for risk propagation. Graph traversals of unbounded depth are tested against Python instead."""

_ITERATION_CTES = "".join(f""",
step{n} AS (
    SELECT x.node_type, x.node_id, x.n_links, 0.15 * x.base + 0.85 * sum(p.risk / p.n_links) AS risk
    FROM nodes x
    JOIN arcs USING (node_type, node_id)
    JOIN step{n - 1} p ON p.node_type <> x.node_type AND p.node_id = arcs.other_id
    GROUP BY x.node_type, x.node_id, x.n_links, x.base
)""" for n in range(1, 11))

FRAUD_RISK_PROPAGATION = f"""
WITH links AS (
    SELECT DISTINCT user_id, recipient_id FROM transfers
    WHERE user_id IS NOT NULL AND recipient_id IS NOT NULL
),
arcs AS (
    SELECT 'user' AS node_type, user_id AS node_id, recipient_id AS other_id FROM links
    UNION ALL SELECT 'recipient', recipient_id, user_id FROM links
),
tainted AS (SELECT recipient_id FROM transfers JOIN fraud_labels USING (transaction_id) WHERE is_fraud),
nodes AS (
    SELECT node_type, node_id, count(*) AS n_links,
           if(node_type = 'recipient' AND node_id IN (SELECT * FROM tainted), 1, 0)::DOUBLE AS base
    FROM arcs GROUP BY node_type, node_id
),
step0 AS (SELECT *, base AS risk FROM nodes){_ITERATION_CTES}
SELECT * FROM step10
"""
