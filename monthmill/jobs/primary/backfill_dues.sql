-- The wording of the error is left open, so it has no column here.
WITH months AS (
    SELECT strftime(month_start, '%Y%m') AS anomes, month_start
    FROM generate_series(DATE '2024-02-01', DATE '2025-01-01', INTERVAL 1 MONTH) AS t(month_start)
),
legacy AS (
    SELECT *,
           CASE WHEN regexp_full_match(next_due, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                     AND next_due NOT LIKE '%/0000'
                THEN try_strptime(next_due, '%d/%m/%Y')::DATE END AS next_due_date
    FROM publico_layout7
),
outcomes AS (
    SELECT anomes, count(row_id) AS n_rows, count(next_due) > count(next_due_date) AS failed
    FROM months LEFT JOIN legacy ON ref_month::VARCHAR = anomes
    GROUP BY anomes
)
SELECT 'dues' AS table_name, 'dues/anomes=' || anomes AS period_id,
       if(failed, 'fail', 'success') AS state, if(failed, NULL, n_rows) AS n_rows,
       if(bool_or(failed) OVER (), 'fail', 'success') AS table_state
FROM outcomes
