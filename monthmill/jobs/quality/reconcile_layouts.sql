WITH current_snapshots AS (
    SELECT * FROM publico_layout9
    QUALIFY row_number() OVER (
        PARTITION BY contract_id, anomes ORDER BY loaded_at DESC, snapshot_id DESC) = 1
),
legacy AS (
    SELECT *, contract_no AS contract_id, ref_month::VARCHAR AS anomes
    FROM publico_layout7
    QUALIFY row_number() OVER (
        PARTITION BY contract_no, ref_month ORDER BY load_ts DESC, row_id DESC) = 1
)
SELECT contract_id, anomes,
       CASE WHEN snapshot_id IS NULL THEN 'only_layout7'
            WHEN row_id IS NULL THEN 'only_layout9'
            WHEN client_no IS NOT DISTINCT FROM customer_id
                 AND days_late IS NOT DISTINCT FROM days_past_due
                 AND balance_cents IS NOT DISTINCT FROM (balance * 100)::BIGINT THEN 'equal'
            ELSE 'differs' END AS outcome,
       TRY_CAST((balance * 100)::HUGEINT - balance_cents AS BIGINT) AS balance_gap_cents,
       days_past_due::BIGINT - days_late AS days_gap
FROM current_snapshots FULL JOIN legacy USING (contract_id, anomes)
