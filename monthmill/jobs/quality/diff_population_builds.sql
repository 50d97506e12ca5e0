WITH known AS (
    SELECT 'old' AS build, * FROM publico_layout9 WHERE loaded_at < DATE '2025-01-01'
    UNION ALL
    SELECT 'new', * FROM publico_layout9
),
kept AS (
    SELECT * FROM known
    QUALIFY row_number() OVER (
        PARTITION BY build, contract_id, anomes ORDER BY loaded_at DESC, snapshot_id DESC) = 1
),
builds AS (
    SELECT build, customer_id, anomes, count(*) AS n,
           (coalesce(sum(balance), 0) * 100)::BIGINT AS cents
    FROM kept
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, anomes,
       CASE WHEN o.n IS NULL THEN 'added' WHEN w.n IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       o.n AS old_contracts, w.n AS new_contracts,
       o.cents AS old_balance_cents, w.cents AS new_balance_cents
FROM (FROM builds WHERE build = 'old') o
FULL JOIN (FROM builds WHERE build = 'new') w USING (customer_id, anomes)
WHERE o.n IS DISTINCT FROM w.n OR o.cents IS DISTINCT FROM w.cents
