WITH RECURSIVE edges AS (
    SELECT * FROM (SELECT table_name, unnest(depends_on) AS upstream FROM table_specs)
    WHERE upstream IN (SELECT table_name FROM table_specs)
),
walks(table_name, upstream, steps) AS (
    SELECT table_name, table_name, 0 FROM table_specs
    UNION
    SELECT w.table_name, e.upstream, steps + 1
    FROM walks w JOIN edges e ON e.table_name = w.upstream
    WHERE steps < (SELECT count(*) FROM table_specs)
)
-- Only a walk through a circle can take as many steps as there are tables.
SELECT table_name, nullif(max(steps), (SELECT count(*) FROM table_specs))::INT AS wave,
       count(DISTINCT upstream) - 1 AS n_upstream
FROM walks
GROUP BY table_name
