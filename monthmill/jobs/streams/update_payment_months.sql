WITH distinct_payments AS (SELECT DISTINCT ON (payment_id) * FROM payments)
SELECT customer_id, count(*) AS n_payments, sum(coalesce(amount, 0) * 100)::BIGINT AS paid_cents,
       max(paid_at) AS last_paid_at, strftime(paid_at, '%Y%m') AS anomes
FROM distinct_payments JOIN credit_contracts USING (contract_id)
GROUP BY ALL
