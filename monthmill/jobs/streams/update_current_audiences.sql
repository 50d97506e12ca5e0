SELECT DISTINCT ON (contract_id) contract_id, anomes, snapshot_id, customer_id, days_past_due,
       CASE days_past_due > 0 WHEN true THEN 'em_atraso' WHEN false THEN 'em_dia' END AS audience
FROM publico_layout9
ORDER BY anomes DESC, loaded_at DESC, snapshot_id DESC
