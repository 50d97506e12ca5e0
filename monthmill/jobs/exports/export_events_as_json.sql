SELECT event_id, customer_id, event_ts, traffic_source, device, params FROM web_events
