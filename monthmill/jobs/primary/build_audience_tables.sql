WITH current_snapshots AS (
    SELECT * FROM publico_layout9
    QUALIFY row_number() OVER (
        PARTITION BY contract_id, anomes ORDER BY loaded_at DESC, snapshot_id DESC) = 1
),
population AS (
    SELECT customer_id, count(*) AS n_contracts, max(days_past_due) AS max_days_past_due, anomes
    FROM current_snapshots
    WHERE customer_id IS NOT NULL AND anomes IN ('202411', '202412', '202501')
    GROUP BY customer_id, anomes
)
SELECT 'default' AS audience, * FROM population
UNION ALL
SELECT 'em_dia', * FROM population WHERE max_days_past_due <= 0
UNION ALL
SELECT 'em_atraso', * FROM population WHERE max_days_past_due > 0
