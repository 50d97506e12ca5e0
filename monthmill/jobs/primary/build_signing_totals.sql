SELECT customer_id, count(*) AS n_contracts,
       (coalesce(sum(principal), 0) * 100)::BIGINT AS principal_cents,
       min(signed_at) AS first_signed_at
FROM credit_contracts
WHERE strftime(signed_at, '%Y%m') IN ('202411', '202412', '202501')
GROUP BY customer_id, strftime(signed_at, '%Y%m')
