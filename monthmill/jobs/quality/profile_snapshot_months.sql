WITH value_counts AS (
    SELECT anomes, column_name, value, count(*) AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM publico_layout9)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        customer_id, product_code, days_past_due, balance, next_due_date, rating))
    GROUP BY ALL
)
SELECT anomes, column_name, sum(n)::BIGINT AS n_rows,
       coalesce(max(n) FILTER (value IS NULL), 0) AS n_null, count(value) AS n_distinct,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM value_counts
GROUP BY ALL
