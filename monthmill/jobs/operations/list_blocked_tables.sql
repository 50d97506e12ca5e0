WITH RECURSIVE last_attempts AS (
    SELECT * FROM build_log
    QUALIFY row_number() OVER (
        PARTITION BY run_id, table_name, anomes ORDER BY finished_at DESC, log_id DESC) = 1
),
failed AS (SELECT DISTINCT run_id, table_name FROM last_attempts WHERE state = 'fail'),
edges AS (SELECT table_name, unnest(depends_on) AS upstream FROM table_specs),
walks(table_name, upstream, steps) AS (
    SELECT table_name, upstream, 1 FROM edges
    UNION
    SELECT w.table_name, e.upstream, steps + 1
    FROM walks w JOIN edges e ON e.table_name = w.upstream
    WHERE steps < (SELECT count(*) FROM table_specs)
),
paths AS (SELECT table_name, upstream, min(steps) AS steps FROM walks GROUP BY ALL)
SELECT run_id, p.table_name, min(steps) AS distance, count(*) AS n_failed_upstream
FROM paths p JOIN failed f ON f.table_name = p.upstream
WHERE NOT EXISTS (FROM failed own WHERE own.run_id = f.run_id AND own.table_name = p.table_name)
GROUP BY ALL
