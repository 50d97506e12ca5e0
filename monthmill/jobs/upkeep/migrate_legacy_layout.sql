WITH current_snapshots AS (
    SELECT * FROM publico_layout9
    QUALIFY row_number() OVER (
        PARTITION BY contract_id, anomes ORDER BY loaded_at DESC, snapshot_id DESC) = 1
),
legacy AS (
    SELECT *,
           CASE WHEN regexp_full_match(next_due, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                     AND next_due NOT LIKE '%/0000'
                THEN try_strptime(next_due, '%d/%m/%Y')::DATE END AS next_due_date
    FROM publico_layout7
),
convertible AS (
    SELECT *, ref_month::VARCHAR AS anomes
    FROM legacy
    WHERE ref_month BETWEEN 100001 AND 999912 AND ref_month % 100 BETWEEN 1 AND 12
      AND (next_due IS NULL OR next_due_date IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY contract_no, ref_month ORDER BY load_ts DESC, row_id DESC) = 1
)
SELECT contract_id, customer_id, days_past_due, (balance * 100)::BIGINT AS balance_cents,
       next_due_date, 'layout9' AS origin, anomes
FROM current_snapshots
UNION ALL
SELECT contract_no, client_no, days_late, balance_cents, next_due_date, 'layout7', anomes
FROM convertible l
WHERE NOT EXISTS (FROM publico_layout9 s WHERE contract_id = contract_no AND s.anomes = l.anomes)
