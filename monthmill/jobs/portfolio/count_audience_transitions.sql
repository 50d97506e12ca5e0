WITH current_snapshots AS (
    SELECT * FROM publico_layout9
    QUALIFY row_number() OVER (
        PARTITION BY contract_id, anomes ORDER BY loaded_at DESC, snapshot_id DESC) = 1
),
months AS (
    SELECT strftime(month_start, '%Y%m') AS anomes, month_start
    FROM generate_series(DATE '2024-02-01', DATE '2025-01-01', INTERVAL 1 MONTH) AS t(month_start)
),
population AS (
    SELECT customer_id, month_start, (coalesce(sum(balance), 0) * 100)::BIGINT AS cents,
           CASE WHEN max(days_past_due) > 0 THEN 'em_atraso'
                WHEN max(days_past_due) <= 0 THEN 'em_dia'
                ELSE 'unknown' END AS audience
    FROM current_snapshots JOIN months USING (anomes)
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, month_start
),
earlier AS (SELECT * REPLACE (month_start + INTERVAL 1 MONTH AS month_start) FROM population)
SELECT anomes, coalesce(earlier.audience, 'absent') AS from_audience,
       coalesce(population.audience, 'absent') AS to_audience, count(*) AS n_customers,
       coalesce(sum(earlier.cents), 0)::BIGINT AS balance_cents
FROM earlier FULL JOIN population USING (customer_id, month_start) JOIN months USING (month_start)
WHERE anomes >= '202403'
GROUP BY ALL
