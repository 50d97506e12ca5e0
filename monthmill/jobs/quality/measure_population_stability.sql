WITH current_snapshots AS (
    SELECT * FROM publico_layout9
    QUALIFY row_number() OVER (
        PARTITION BY contract_id, anomes ORDER BY loaded_at DESC, snapshot_id DESC) = 1
),
binned AS (
    SELECT anomes, unnest(['rating', 'product_code', 'days_past_due']) AS feature,
           unnest([rating, product_code,
                   CASE WHEN days_past_due <= 0 THEN 'none'
                        WHEN days_past_due <= 30 THEN '1-30'
                        WHEN days_past_due <= 90 THEN '31-90'
                        WHEN days_past_due > 90 THEN '91+' END]) AS bin
    FROM current_snapshots
    WHERE anomes IN ('202412', '202501')
),
counts AS (
    SELECT feature, count(*) FILTER (anomes = '202412')::DOUBLE AS earlier,
           count(*) FILTER (anomes = '202501')::DOUBLE AS later
    FROM binned
    GROUP BY feature, bin
),
shares AS (
    SELECT feature, (earlier + 0.5) / (sum(earlier) OVER f + 0.5 * count(*) OVER f) AS p,
           (later + 0.5) / (sum(later) OVER f + 0.5 * count(*) OVER f) AS q
    FROM counts
    WINDOW f AS (PARTITION BY feature)
)
SELECT feature, count(*) AS n_bins, sum((q - p) * ln(q / p)) AS psi
FROM shares
GROUP BY feature
