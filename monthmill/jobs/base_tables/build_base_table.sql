WITH current_snapshots AS (
    SELECT * FROM publico_layout9
    QUALIFY row_number() OVER (
        PARTITION BY contract_id, anomes ORDER BY loaded_at DESC, snapshot_id DESC) = 1
),
population AS (
    SELECT customer_id, count(*) AS n_contracts, max(days_past_due) AS max_days_past_due, anomes
    FROM current_snapshots
    WHERE customer_id IS NOT NULL AND anomes IN ('202411', '202412', '202501')
    GROUP BY customer_id, anomes
),
pay AS (
    SELECT customer_id, strftime(paid_at, '%Y%m') AS anomes, count(*) AS pay_n_payments,
           (coalesce(sum(amount), 0) * 100)::BIGINT AS pay_paid_cents
    FROM (SELECT DISTINCT * FROM payments) JOIN credit_contracts USING (contract_id)
    GROUP BY ALL
),
web AS (
    SELECT customer_id, strftime(event_ts, '%Y%m') AS anomes,
           count(DISTINCT event_id) AS web_n_events,
           count(DISTINCT event_ts::DATE) AS web_active_days
    FROM web_events
    GROUP BY ALL
)
SELECT customer_id, n_contracts, max_days_past_due, pay_n_payments, pay_paid_cents, web_n_events,
       web_active_days, anomes
FROM population
LEFT JOIN pay USING (customer_id, anomes)
LEFT JOIN web USING (customer_id, anomes)
