WITH months AS (
    SELECT strftime(month_start, '%Y%m') AS anomes, month_start
    FROM generate_series(DATE '2024-02-01', DATE '2025-01-01', INTERVAL 1 MONTH) AS t(month_start)
),
population AS (
    SELECT DISTINCT customer_id, anomes,
           strftime(month_start - INTERVAL 1 MONTH, '%Y%m') AS process_month
    FROM publico_layout9 JOIN months USING (anomes)
    WHERE customer_id IS NOT NULL
),
pay AS (
    SELECT customer_id, anomes, count(*) AS pay_n_payments,
           (coalesce(sum(amount), 0) * 100)::BIGINT AS pay_paid_cents
    FROM (SELECT DISTINCT * FROM payments)
    JOIN credit_contracts USING (contract_id)
    JOIN months ON date_diff('month', paid_at, month_start) = 1 AND posted_at < month_start
    GROUP BY ALL
),
web AS (
    SELECT customer_id, anomes, count(DISTINCT event_id) AS web_n_events
    FROM web_events
    JOIN months ON date_diff('month', event_ts, month_start) = 1 AND received_at < month_start
    GROUP BY ALL
)
SELECT customer_id, process_month, pay_n_payments, pay_paid_cents, web_n_events, anomes
FROM population
LEFT JOIN pay USING (customer_id, anomes)
LEFT JOIN web USING (customer_id, anomes)
