WITH months AS (
    SELECT strftime(month_start, '%Y%m') AS anomes, month_start
    FROM generate_series(DATE '2024-02-01', DATE '2025-02-01', INTERVAL 1 MONTH) AS t(month_start)
),
source_rows(source_table, anomes) AS (
    SELECT 'publico_layout7', ref_month::VARCHAR FROM publico_layout7
    UNION ALL SELECT 'publico_layout9', anomes FROM publico_layout9
    UNION ALL SELECT 'payments', strftime(paid_at, '%Y%m') FROM payments
    UNION ALL SELECT 'web_events', strftime(event_ts, '%Y%m') FROM web_events
),
required(source_table, anomes) AS (
    SELECT unnest(['publico_layout7', 'publico_layout9', 'payments', 'web_events']), anomes
    FROM months
)
SELECT source_table, anomes, count(s.anomes) AS n_rows, n_rows = 0 AS missing,
       if(min(n_rows) OVER (PARTITION BY anomes) = 0, 'fail', 'ok') AS period_state
FROM required LEFT JOIN source_rows s USING (source_table, anomes)
GROUP BY source_table, anomes
