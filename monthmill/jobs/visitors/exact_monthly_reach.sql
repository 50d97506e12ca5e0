WITH visits AS (
    SELECT date_trunc('month', event_ts) AS month_start, event_name, visitor_id
    FROM web_events
    WHERE event_ts IS NOT NULL
)
SELECT strftime(month_start, '%Y%m') AS anomes, event_name, count(*) AS n_rows,
       count(DISTINCT visitor_id) AS visitors,
       (SELECT count(DISTINCT visitor_id) FROM visits recent
        WHERE recent.event_name = visits.event_name
          AND date_diff('month', recent.month_start, visits.month_start) BETWEEN 0 AND 2)
           AS visitors_3m
FROM visits
GROUP BY month_start, event_name
