WITH months AS (
    SELECT strftime(month_start, '%Y%m') AS anomes, if(anomes <= '202407', 7, 9) AS layout
    FROM generate_series(DATE '2024-02-01', DATE '2025-01-01', INTERVAL 1 MONTH) AS t(month_start)
),
pooled AS (
    SELECT 9 AS layout, snapshot_id, contract_id, customer_id, anomes, days_past_due, loaded_at
    FROM publico_layout9
    UNION ALL
    SELECT 7, row_id, contract_no, client_no, ref_month::VARCHAR, days_late, load_ts
    FROM publico_layout7
)
SELECT contract_id, customer_id, days_past_due,
       'database' || layout || '.publico_layout' || layout AS source_table, anomes
FROM pooled JOIN months USING (anomes, layout)
QUALIFY row_number() OVER (
    PARTITION BY contract_id, anomes ORDER BY loaded_at DESC, snapshot_id DESC) = 1
