WITH current_snapshots AS (
    SELECT * FROM publico_layout9
    QUALIFY row_number() OVER (
        PARTITION BY contract_id, anomes ORDER BY loaded_at DESC, snapshot_id DESC) = 1
),
population AS (
    SELECT customer_id, count(*) AS n_contracts, max(days_past_due) AS max_days_past_due, anomes
    FROM current_snapshots
    WHERE customer_id IS NOT NULL AND anomes IN ('202411', '202412', '202501')
    GROUP BY customer_id, anomes
),
web AS (
    SELECT customer_id, strftime(event_ts, '%Y%m') AS anomes, count(*) AS web_n_events,
           count(*) FILTER (event_name = 'renegotiation_view') AS web_n_renegotiation_views
    FROM (SELECT DISTINCT * FROM web_events)
    GROUP BY ALL
)
SELECT if(max_days_past_due > 0, 'em_atraso', 'em_dia') AS audience, customer_id,
       max_days_past_due, web_n_events, web_n_renegotiation_views, anomes
FROM population LEFT JOIN web USING (customer_id, anomes)
WHERE max_days_past_due IS NOT NULL
