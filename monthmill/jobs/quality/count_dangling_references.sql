SELECT 'publico_layout7.contract_no' AS link,
       count(*) AS n_rows, count(*) - count(value) AS n_null,
       count(value) FILTER (NOT found) AS n_orphans,
       count(DISTINCT value) FILTER (NOT found) AS n_orphan_keys
FROM (SELECT contract_no AS value, value IN (SELECT contract_id FROM credit_contracts) AS found
      FROM publico_layout7)
UNION ALL
SELECT 'publico_layout9.contract_id' AS link,
       count(*) AS n_rows, count(*) - count(value) AS n_null,
       count(value) FILTER (NOT found) AS n_orphans,
       count(DISTINCT value) FILTER (NOT found) AS n_orphan_keys
FROM (SELECT contract_id AS value, value IN (SELECT contract_id FROM credit_contracts) AS found
      FROM publico_layout9)
UNION ALL
SELECT 'payments.contract_id' AS link,
       count(*) AS n_rows, count(*) - count(value) AS n_null,
       count(value) FILTER (NOT found) AS n_orphans,
       count(DISTINCT value) FILTER (NOT found) AS n_orphan_keys
FROM (SELECT contract_id AS value, value IN (SELECT contract_id FROM credit_contracts) AS found
      FROM payments)
UNION ALL
SELECT 'publico_layout9.customer_id' AS link,
       count(*) AS n_rows, count(*) - count(value) AS n_null,
       count(value) FILTER (NOT found) AS n_orphans,
       count(DISTINCT value) FILTER (NOT found) AS n_orphan_keys
FROM (SELECT customer_id AS value, value IN (SELECT customer_id FROM customer_versions) AS found
      FROM publico_layout9)
UNION ALL
SELECT 'credit_contracts.customer_id' AS link,
       count(*) AS n_rows, count(*) - count(value) AS n_null,
       count(value) FILTER (NOT found) AS n_orphans,
       count(DISTINCT value) FILTER (NOT found) AS n_orphan_keys
FROM (SELECT customer_id AS value, value IN (SELECT customer_id FROM customer_versions) AS found
      FROM credit_contracts)
UNION ALL
SELECT 'web_events.customer_id' AS link,
       count(*) AS n_rows, count(*) - count(value) AS n_null,
       count(value) FILTER (NOT found) AS n_orphans,
       count(DISTINCT value) FILTER (NOT found) AS n_orphan_keys
FROM (SELECT customer_id AS value, value IN (SELECT customer_id FROM customer_versions) AS found
      FROM web_events)
UNION ALL
SELECT 'credit_contracts.product_code' AS link,
       count(*) AS n_rows, count(*) - count(value) AS n_null,
       count(value) FILTER (NOT found) AS n_orphans,
       count(DISTINCT value) FILTER (NOT found) AS n_orphan_keys
FROM (SELECT product_code AS value, value IN (SELECT product_code FROM credit_products) AS found
      FROM credit_contracts)
