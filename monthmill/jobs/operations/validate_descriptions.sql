WITH judged AS (
    SELECT table_name,
           CASE WHEN coalesce(file_format, '') NOT IN ('parquet', 'csv', 'json') THEN 'format'
                WHEN compression NOT IN ('snappy', 'gzip', 'bzip2') THEN 'compression'
                WHEN coalesce(write_mode, '') NOT IN ('overwrite', 'append') THEN 'mode'
                WHEN len(partitioned_by) > 0 AND coalesce(len(partitions_types), 0) = 0
                    THEN 'partitions'
                WHEN NOT starts_with(coalesce(table_path, ''), 's3://') THEN 'path'
           END AS broken_rule
    FROM table_specs
)
SELECT table_name, broken_rule IS NULL AS is_valid, broken_rule FROM judged
