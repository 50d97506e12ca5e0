WITH months AS (
    SELECT strftime(month_start, '%Y%m') AS anomes, month_start
    FROM generate_series(DATE '2024-02-01', DATE '2025-01-01', INTERVAL 1 MONTH) AS t(month_start)
),
population AS (
    SELECT DISTINCT unnest(['pay', 'web', 'signed']) AS feature_table, customer_id, anomes
    FROM publico_layout9
),
features(feature_table, customer_id, anomes) AS (
    SELECT 'pay', customer_id, strftime(paid_at, '%Y%m')
    FROM payments JOIN credit_contracts USING (contract_id)
    UNION SELECT 'web', customer_id, strftime(event_ts, '%Y%m') FROM web_events
    UNION SELECT 'signed', customer_id, strftime(signed_at, '%Y%m') FROM credit_contracts
),
paired AS (
    SELECT feature_table, anomes, p.customer_id AS member, f.customer_id AS featured
    FROM population p FULL JOIN features f USING (feature_table, customer_id, anomes)
)
SELECT anomes, feature_table, count(member) AS n_population,
       count(member) FILTER (featured IS NOT NULL) AS n_matched,
       count(featured) FILTER (member IS NULL) AS n_unused,
       n_matched / nullif(n_population, 0) AS coverage
FROM (SELECT anomes, unnest(['pay', 'web', 'signed']) AS feature_table FROM months)
LEFT JOIN paired USING (feature_table, anomes)
GROUP BY anomes, feature_table
