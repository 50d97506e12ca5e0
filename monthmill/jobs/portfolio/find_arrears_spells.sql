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
late AS (
    SELECT *, lag(month_start) OVER (PARTITION BY contract_id ORDER BY anomes) AS previous
    FROM dated
    WHERE days_past_due > 0
),
numbered AS (
    SELECT *, count(*) FILTER (date_diff('month', previous, month_start) > 1)
                  OVER (PARTITION BY contract_id ORDER BY anomes) AS spell_no
    FROM late
),
spells AS (
    SELECT contract_id, min(anomes) AS first_anomes, max(anomes) AS last_anomes,
           count(*) AS n_months, max(days_past_due) AS max_days,
           max(month_start) + INTERVAL 1 MONTH AS month_start
    FROM numbered
    GROUP BY contract_id, spell_no
)
SELECT contract_id, first_anomes, last_anomes, n_months, max_days,
       coalesce(days_past_due <= 0, false) AS cured
FROM spells LEFT JOIN dated USING (contract_id, month_start)
