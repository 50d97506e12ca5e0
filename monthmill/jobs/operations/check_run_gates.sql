WITH last_attempts AS (
    SELECT * FROM build_log
    QUALIFY row_number() OVER (
        PARTITION BY run_id, table_name, anomes ORDER BY finished_at DESC, log_id DESC) = 1
),
states AS (
    SELECT run_id, table_name, bool_or(state = 'fail') AS failed FROM last_attempts GROUP BY ALL
)
SELECT run_id, count(*) AS n_tables, count(*) FILTER (failed) AS n_failed,
       coalesce(string_agg(table_name, ',' ORDER BY table_name) FILTER (failed), '')
           AS failed_tables,
       if(bool_or(failed), 'fail', 'ok') AS gate
FROM states
GROUP BY run_id
