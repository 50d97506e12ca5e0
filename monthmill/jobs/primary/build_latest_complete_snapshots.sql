WITH current_snapshots AS (
    SELECT * FROM publico_layout9
    QUALIFY row_number() OVER (
        PARTITION BY contract_id, anomes ORDER BY loaded_at DESC, snapshot_id DESC) = 1
),
builds(build_no, months) AS (
    VALUES (1, ['202411', '202412', '202501']), (2, ['202412', '202501', '202502'])
),
last_complete AS (
    SELECT arg_max(months, build_no) AS months
    FROM builds
    WHERE list_has_all((SELECT list(DISTINCT anomes) FROM publico_layout9), months)
)
SELECT contract_id, customer_id, days_past_due, balance, anomes
FROM current_snapshots
WHERE anomes IN (SELECT unnest(months) FROM last_complete)
