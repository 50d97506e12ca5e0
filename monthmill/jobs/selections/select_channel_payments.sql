SELECT customer_id, strftime(due_date, '%Y%m') AS anomes, count(*) AS n_payments,
       (coalesce(sum(amount), 0) * 100)::BIGINT AS paid_cents, '202412' AS process_date
FROM (SELECT DISTINCT * FROM payments) JOIN credit_contracts USING (contract_id)
WHERE anomes IN ('202411', '202412', '202501')
  AND posted_at < DATE '2025-01-01' AND channel = 'dealer''s desk'
GROUP BY customer_id, anomes
