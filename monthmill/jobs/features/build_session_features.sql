WITH events AS (
    SELECT DISTINCT event_id, customer_id, event_ts
    FROM web_events
    WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL
),
marked AS (
    SELECT *, lag(event_ts) OVER (PARTITION BY customer_id ORDER BY event_ts, event_id) AS previous
    FROM events
),
numbered AS (
    SELECT *, count(*) FILTER (event_ts > previous + INTERVAL 30 MINUTE)
                  OVER (PARTITION BY customer_id ORDER BY event_ts, event_id) AS session_no
    FROM marked
),
sessions AS (
    SELECT customer_id, strftime(min(event_ts), '%Y%m') AS anomes, count(*) AS n,
           epoch_us(max(event_ts)) - epoch_us(min(event_ts)) AS duration
    FROM numbered
    GROUP BY customer_id, session_no
)
SELECT customer_id, count(*) AS n_sessions, sum(n)::BIGINT AS n_events,
       count(*) FILTER (n = 1) AS n_bounces, sum(duration)::BIGINT AS total_duration_us,
       max(duration) AS max_duration_us, anomes
FROM sessions
GROUP BY ALL
