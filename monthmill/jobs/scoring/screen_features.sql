WITH months AS (
    SELECT strftime(month_start, '%Y%m') AS anomes, month_start
    FROM generate_series(DATE '2024-02-01', DATE '2024-12-01', INTERVAL 1 MONTH) AS t(month_start)
),
current_snapshots AS (
    SELECT * FROM publico_layout9 JOIN months USING (anomes)
    QUALIFY row_number() OVER (
        PARTITION BY contract_id, anomes ORDER BY loaded_at DESC, snapshot_id DESC) = 1
),
cases AS (
    SELECT s.*, principal, term_months, channel, later.days_past_due > 30 AS is_bad
    FROM current_snapshots s
    JOIN current_snapshots later ON later.contract_id = s.contract_id
        AND later.month_start = s.month_start + INTERVAL 1 MONTH
    LEFT JOIN credit_contracts c ON c.contract_id = s.contract_id
    WHERE later.days_past_due IS NOT NULL
),
numbers AS (
    SELECT unnest(['days_past_due', 'balance', 'principal', 'term_months']) AS feature,
           unnest([days_past_due, balance, principal, term_months]) AS number, is_bad
    FROM cases
),
binned AS (
    SELECT unnest(['rating', 'product_code', 'channel']) AS feature,
           '=' || unnest([rating, product_code, channel]) AS bin, is_bad
    FROM cases
    UNION ALL
    SELECT feature, if(number IS NULL, NULL, (
               10 * (rank() OVER (PARTITION BY feature ORDER BY number NULLS LAST) - 1)
               // count(number) OVER (PARTITION BY feature))::VARCHAR), is_bad
    FROM numbers
),
shares AS (
    SELECT feature, bin, count(*) FILTER (NOT is_bad) AS n_good, count(*) FILTER (is_bad) AS n_bad,
           (n_good + 0.5) / sum(n_good + 0.5) OVER (PARTITION BY feature) AS g,
           (n_bad + 0.5) / sum(n_bad + 0.5) OVER (PARTITION BY feature) AS b
    FROM binned GROUP BY feature, bin
)
SELECT feature, coalesce(bin, 'null') AS bin, n_good, n_bad, ln(g / b) AS woe,
       sum((g - b) * ln(g / b)) OVER (PARTITION BY feature) AS information_value
FROM shares
