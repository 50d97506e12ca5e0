SELECT event_id, customer_id, event_ts, event_name, strftime(event_ts, '%Y%m') AS anomes,
       date_diff('month', event_ts, DATE '2025-01-01')::INT AS months_back
FROM web_events
WHERE anomes IN ('202411', '202412', '202501')
