-- The first run in a warehouse.
SELECT customer_id, count(DISTINCT event_id) AS n_events, max(received_at) AS last_received_at,
       strftime(event_ts, '%Y%m') AS anomes
FROM web_events
WHERE customer_id IS NOT NULL AND anomes IN ('202411', '202412', '202501')
GROUP BY customer_id, anomes
