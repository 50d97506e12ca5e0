WITH periods AS (
    SELECT run_id, table_name, anomes, count(DISTINCT log_id) AS n,
           arg_max(state, (finished_at, log_id)) AS last_state
    FROM build_log
    GROUP BY ALL
)
SELECT run_id, table_name, sum(n)::BIGINT AS n_attempts, count(*) AS n_periods,
       count(*) FILTER (last_state = 'fail') AS n_failed_periods,
       if(n_failed_periods > 0, 'fail', 'success') AS state
FROM periods
GROUP BY run_id, table_name
