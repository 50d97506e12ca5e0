WITH months AS (
    SELECT strftime(month_start, '%Y%m') AS anomes, month_start
    FROM generate_series(DATE '2024-02-01', DATE '2025-01-01', INTERVAL 1 MONTH) AS t(month_start)
),
current_snapshots AS (
    SELECT * FROM publico_layout9 JOIN months USING (anomes)
    QUALIFY row_number() OVER (
        PARTITION BY contract_id, anomes ORDER BY loaded_at DESC, snapshot_id DESC) = 1
),
cases AS (
    SELECT s.contract_id, s.anomes, s.rating,
           if(s.days_past_due > 0, 'em_atraso', 'em_dia') AS audience,
           max(later.days_past_due) > 30 AS is_bad
    FROM current_snapshots s
    JOIN current_snapshots later ON later.contract_id = s.contract_id
        AND datediff('month', s.month_start, later.month_start) BETWEEN 1 AND 3
    WHERE s.anomes <= '202410' AND s.days_past_due IS NOT NULL
      AND s.rating IN ('A', 'B', 'C', 'D', 'E')
    GROUP BY ALL
    HAVING is_bad OR count(later.days_past_due) = 3
),
pairs AS (
    SELECT anomes, audience,
           avg(CASE WHEN bad.rating > good.rating THEN 1 WHEN bad.rating = good.rating THEN 0.5
                    ELSE 0 END) AS auc
    FROM cases bad JOIN cases good USING (anomes, audience)
    WHERE bad.is_bad AND NOT good.is_bad
    GROUP BY ALL
),
cutoffs AS (
    SELECT anomes, audience, cutoff, count(*) AS n_cases, count(*) FILTER (is_bad) AS n_bad,
           abs(avg((rating <= cutoff)::INT) FILTER (is_bad)
               - avg((rating <= cutoff)::INT) FILTER (NOT is_bad)) AS gap
    FROM cases, unnest(['A', 'B', 'C', 'D', 'E']) AS t(cutoff)
    GROUP BY ALL
)
SELECT anomes, audience, n_cases, n_bad, auc, max(gap) AS ks
FROM cutoffs LEFT JOIN pairs USING (anomes, audience)
GROUP BY ALL
