WITH pooled AS (
    SELECT 9 AS layout, snapshot_id, contract_id, customer_id, anomes, days_past_due,
           (balance * 100)::BIGINT AS balance_cents, loaded_at
    FROM publico_layout9
    WHERE anomes IN ('202411', '202412', '202501')
    UNION ALL
    SELECT 7, row_id, contract_no, client_no, ref_month::VARCHAR, days_late, balance_cents, load_ts
    FROM publico_layout7
    WHERE ref_month IN (202411, 202412, 202501)
),
kept AS (
    SELECT * FROM pooled
    QUALIFY row_number() OVER (
        PARTITION BY contract_id, anomes ORDER BY layout DESC, loaded_at DESC, snapshot_id DESC) = 1
)
SELECT customer_id, count(*) AS n_contracts, sum(balance_cents)::BIGINT AS balance_cents,
       max(days_past_due) AS max_days_past_due, anomes
FROM kept
WHERE customer_id IS NOT NULL AND (SELECT count(DISTINCT (layout, anomes)) FROM pooled) = 6
GROUP BY customer_id, anomes
