WITH months(anomes) AS (VALUES ('202411'), ('202412'), ('202501')),
source_rows(table_name, source, customer_id, anomes) AS (
    SELECT 'publico', 9, customer_id, anomes FROM publico_layout9
    UNION ALL
    SELECT 'publico', 7, client_no, ref_month::VARCHAR FROM publico_layout7
    UNION ALL
    SELECT 'pay', 0, customer_id, strftime(paid_at, '%Y%m')
    FROM payments LEFT JOIN credit_contracts USING (contract_id)
    UNION ALL
    SELECT 'web', 0, customer_id, strftime(event_ts, '%Y%m') FROM web_events
),
primary_tables AS (
    SELECT table_name, table_name AS rows_of,
           3 * n_sources = (SELECT count(DISTINCT (source, anomes))
                            FROM source_rows s JOIN months USING (anomes)
                            WHERE s.table_name = t.table_name) AS built
    FROM (VALUES ('publico', 2), ('pay', 1), ('web', 1)) AS t(table_name, n_sources)
),
all_tables AS (
    FROM primary_tables
    UNION ALL
    SELECT 'abt', 'publico', bool_and(built) FROM primary_tables
)
SELECT table_name, table_name || '/anomes=' || anomes AS period_id,
       if(built, 'success', 'fail') AS state,
       if(built, (SELECT count(DISTINCT customer_id) FROM source_rows s
                  WHERE s.table_name = rows_of AND s.anomes = months.anomes), NULL) AS n_rows
FROM all_tables, months
