WITH pooled AS (
    SELECT 'database9' AS source_db, snapshot_id, contract_id, customer_id, anomes, days_past_due,
           loaded_at
    FROM publico_layout9
    UNION ALL
    SELECT 'database7', row_id, contract_no, client_no, ref_month::VARCHAR, days_late, load_ts
    FROM publico_layout7
),
kept AS (
    SELECT source_db, contract_id, customer_id, days_past_due, anomes
    FROM pooled
    WHERE anomes IN ('202411', '202412', '202501')
    QUALIFY row_number() OVER (
        PARTITION BY contract_id, anomes
        ORDER BY source_db DESC, loaded_at DESC, snapshot_id DESC) = 1
)
SELECT 'default' AS audience, * FROM kept
UNION ALL
SELECT 'em_dia', * FROM kept WHERE days_past_due <= 0
UNION ALL
SELECT 'em_atraso', * FROM kept WHERE days_past_due > 0 AND anomes <> '202411'
