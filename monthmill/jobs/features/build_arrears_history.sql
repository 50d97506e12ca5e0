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
    SELECT customer_id, anomes, month_start, max(days_past_due) AS days,
           (coalesce(sum(balance), 0) * 100)::BIGINT AS cents
    FROM dated
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    SELECT customer_id, p.anomes, p.cents - h.cents AS change, h.days,
           date_diff('month', h.month_start, p.month_start) AS back
    FROM population p JOIN population h USING (customer_id)
    WHERE back BETWEEN 0 AND 5
)
SELECT customer_id, max(days) FILTER (back <= 2) AS max_days_3m, max(days) AS max_days_6m,
       count(*) AS months_seen_6m, count(*) FILTER (days > 0) AS months_late_6m,
       max(change) FILTER (back = 1) AS balance_change_cents, anomes
FROM pairs
GROUP BY ALL
