WITH totals AS (
    SELECT strftime(paid_at, '%Y%m') AS anomes,
           coalesce(product_family, 'unknown') AS product_family, count(*) AS n_payments,
           count(DISTINCT customer_id) AS n_customers,
           (coalesce(sum(amount), 0) * 100)::BIGINT AS paid_cents
    FROM (SELECT DISTINCT * FROM payments)
    LEFT JOIN credit_contracts USING (contract_id)
    LEFT JOIN credit_products USING (product_code)
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY anomes ORDER BY paid_cents DESC))::INT AS family_rank
FROM totals
