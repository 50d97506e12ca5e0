WITH events AS (
    SELECT DISTINCT *, strftime(event_ts, '%Y%m') AS anomes
    FROM web_events
    WHERE anomes IN ('202411', '202412', '202501')
)
SELECT customer_id, count(*) AS n_events, count(DISTINCT visitor_id) AS n_visitors,
       count(DISTINCT event_ts::DATE) AS active_days,
       coalesce(sum(engagement_ms), 0)::BIGINT AS engagement_ms,
       max(event_ts) AS last_event_ts, anomes
FROM events
WHERE customer_id IS NOT NULL AND (SELECT count(DISTINCT anomes) FROM events) = 3
GROUP BY customer_id, anomes
