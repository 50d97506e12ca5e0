WITH legacy AS (
    SELECT *,
           CASE WHEN regexp_full_match(next_due, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                     AND next_due NOT LIKE '%/0000'
                THEN try_strptime(next_due, '%d/%m/%Y')::DATE END AS next_due_date
    FROM publico_layout7
)
SELECT 'database9' AS source_db, * FROM publico_layout9
UNION ALL
SELECT 'database7', row_id, contract_no, client_no, ref_month::VARCHAR, rtrim(product, ' '),
       days_late, TRY_CAST(balance_cents::DECIMAL(30, 0) * 0.01 AS DECIMAL(14, 2)), next_due_date,
       NULL, load_ts
FROM legacy
