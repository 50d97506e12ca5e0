SELECT customer_id, strftime(event_ts, '%Y%m') AS anomes, count(*) AS n_events,
       count(DISTINCT visitor_id) AS n_visitors, count(DISTINCT event_ts::DATE) AS active_days,
       coalesce(sum(engagement_ms), 0)::BIGINT AS engagement_ms, max(event_ts) AS last_event_ts
FROM (SELECT DISTINCT * FROM web_events)
GROUP BY ALL
