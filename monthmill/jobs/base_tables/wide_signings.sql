SELECT c.customer_id, strftime(signed_at, '%Y%m') AS anomes,
       count(DISTINCT contract_id) AS n_contracts,
       count(DISTINCT contract_id) FILTER (event_id IS NOT NULL) AS n_after_web_visit
FROM credit_contracts c
LEFT JOIN web_events e ON e.customer_id = c.customer_id
    AND event_ts >= signed_at - INTERVAL 168 HOUR AND event_ts < signed_at
GROUP BY ALL
