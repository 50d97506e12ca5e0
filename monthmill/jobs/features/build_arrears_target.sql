WITH current_snapshots AS (
    SELECT * FROM publico_layout9
    QUALIFY row_number() OVER (
        PARTITION BY contract_id, anomes ORDER BY loaded_at DESC, snapshot_id DESC) = 1
),
dated AS (
    SELECT *, try_strptime(anomes, '%Y%m') AS month_start
    FROM current_snapshots
    WHERE regexp_full_match(anomes, '[0-9]{4}(0[1-9]|1[0-2])') AND anomes >= '000101'
),
population AS (
    SELECT customer_id, anomes, month_start, max(days_past_due) AS days
    FROM dated
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT p.customer_id, count(f.days) AS months_observed, max(f.days) AS worst_days,
       CASE WHEN worst_days > 30 THEN 1 WHEN months_observed = 3 THEN 0 END AS target, p.anomes
FROM population p
LEFT JOIN population f ON f.customer_id = p.customer_id
    AND date_diff('month', p.month_start, f.month_start) BETWEEN 1 AND 3
GROUP BY p.customer_id, p.anomes
