-- The first run in a warehouse.
SELECT contract_id, count(*) AS n_payments, (coalesce(sum(amount), 0) * 100)::BIGINT AS paid_cents,
       1 AS build_no, strftime(paid_at, '%Y%m') AS anomes
FROM (SELECT DISTINCT * FROM payments)
GROUP BY contract_id, anomes
