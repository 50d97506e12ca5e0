WITH facts AS (
    SELECT customer_id, strftime(paid_at, '%Y%m') AS anomes, amount,
           if(amount > 0, paid_at::DATE - due_date, NULL) AS delay,
           if(amount > 0, lower(trim(pay_method, ' ')), NULL) AS method
    FROM (SELECT DISTINCT * FROM payments) JOIN credit_contracts USING (contract_id)
),
top_methods AS (
    SELECT customer_id, anomes, method AS top_method
    FROM facts
    WHERE method IS NOT NULL
    GROUP BY customer_id, anomes, method
    QUALIFY row_number() OVER (PARTITION BY customer_id, anomes ORDER BY count(*) DESC, method) = 1
)
SELECT customer_id, (coalesce(sum(amount), 0) * 100)::BIGINT AS paid_cents,
       count(*) FILTER (amount < 0) AS n_reversals, count(*) FILTER (amount > 0) AS n_paid,
       count(*) FILTER (delay > 0) AS n_late, max(delay)::INT AS max_delay_days,
       avg(delay) AS mean_delay_days, top_method, anomes
FROM facts LEFT JOIN top_methods USING (customer_id, anomes)
GROUP BY ALL
