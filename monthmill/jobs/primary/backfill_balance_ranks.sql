WITH current_snapshots AS (
    SELECT * FROM publico_layout9
    QUALIFY row_number() OVER (
        PARTITION BY contract_id, anomes ORDER BY loaded_at DESC, snapshot_id DESC) = 1
),
months AS (
    SELECT strftime(month_start, '%Y%m') AS anomes, month_start
    FROM generate_series(DATE '2024-02-01', DATE '2025-01-01', INTERVAL 1 MONTH) AS t(month_start)
),
balances AS (
    SELECT customer_id, anomes, (coalesce(sum(balance), 0) * 100)::BIGINT AS balance_cents
    FROM current_snapshots JOIN months USING (anomes)
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, anomes
)
SELECT customer_id, balance_cents,
       rank() OVER (PARTITION BY anomes ORDER BY balance_cents DESC) AS balance_rank,
       balance_cents / nullif(sum(balance_cents) OVER (PARTITION BY anomes), 0) AS balance_share,
       anomes
FROM balances
