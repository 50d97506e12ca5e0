WITH arrivals(source_table, happened, arrived) AS (
    SELECT 'payments', paid_at, posted_at FROM (SELECT DISTINCT * FROM payments)
    UNION ALL
    SELECT 'web_events', event_ts, received_at FROM (SELECT DISTINCT * FROM web_events)
),
delays AS (
    SELECT source_table, strftime(happened, '%Y%m') AS anomes,
           greatest(arrived::DATE - last_day(happened), 0) AS delay
    FROM arrivals
    WHERE happened IS NOT NULL
)
SELECT source_table, anomes, count(*) AS n_rows, count(*) FILTER (delay > 0) AS n_late,
       count(*) FILTER (delay > 7) AS n_over_7_days, max(delay)::INT AS max_delay_days
FROM delays
GROUP BY ALL
