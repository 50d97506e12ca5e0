SELECT contract_id, count(event_id) OVER (PARTITION BY contract_id) AS n_events_7d,
       event_id AS last_event_id, traffic_source AS last_traffic_source,
       strftime(signed_at, '%Y%m') AS anomes
FROM credit_contracts c
LEFT JOIN (SELECT DISTINCT * FROM web_events) e ON e.customer_id = c.customer_id
    AND event_ts >= signed_at - INTERVAL 168 HOUR AND event_ts < signed_at
QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY event_ts DESC, event_id DESC) = 1
