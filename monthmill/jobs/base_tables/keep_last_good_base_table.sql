WITH legacy AS (
    SELECT *,
           CASE WHEN regexp_full_match(next_due, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                     AND next_due NOT LIKE '%/0000'
                THEN try_strptime(next_due, '%d/%m/%Y')::DATE END AS next_due_date
    FROM publico_layout7
),
runs(run_no, months) AS (VALUES (1, [202409, 202410, 202411]), (2, [202411, 202412, 202501])),
last_good AS (
    SELECT arg_max(months, run_no) AS months
    FROM runs
    WHERE NOT EXISTS (
        FROM legacy
        WHERE list_contains(months, ref_month) AND next_due IS NOT NULL AND next_due_date IS NULL)
)
SELECT contract_no AS contract_id, customer_id, min(next_due_date) AS next_due_date,
       ref_month::VARCHAR AS anomes
FROM legacy LEFT JOIN credit_contracts c ON c.contract_id = contract_no
WHERE ref_month IN (SELECT unnest(months) FROM last_good)
GROUP BY contract_no, customer_id, ref_month
