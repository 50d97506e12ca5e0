WITH population AS (
    SELECT DISTINCT customer_id, anomes, last_day(try_strptime(anomes, '%Y%m')) AS month_end
    FROM publico_layout9
    WHERE customer_id IS NOT NULL
      AND regexp_full_match(anomes, '[0-9]{4}(0[1-9]|1[0-2])') AND anomes >= '000101'
)
SELECT p.customer_id, count(version_id) OVER (PARTITION BY p.customer_id, anomes) AS n_versions,
       version_id, segment, region_code, monthly_income, anomes
FROM population p
LEFT JOIN customer_versions v ON v.customer_id = p.customer_id AND valid_from::DATE <= month_end
QUALIFY row_number() OVER (
    PARTITION BY p.customer_id, anomes ORDER BY valid_from DESC, version_id DESC) = 1
