SELECT 'publico_layout7' AS source_table, contract_no AS entity_id, ref_month::VARCHAR AS anomes,
       count(*) AS n_rows, count(DISTINCT whole_row) AS n_versions
FROM publico_layout7 whole_row GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'publico_layout9', contract_id, anomes, count(*), count(DISTINCT whole_row)
FROM publico_layout9 whole_row GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'customer_versions', customer_id, strftime(valid_from, '%Y%m'), count(*),
       count(DISTINCT whole_row)
FROM customer_versions whole_row GROUP BY ALL HAVING count(*) > 1
