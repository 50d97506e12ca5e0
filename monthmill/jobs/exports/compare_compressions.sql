-- The size of the files is left open, so it has no column here.
SELECT unnest(['parquet', 'csv', 'json', 'parquet']) AS file_format,
       unnest(['snappy', 'gzip', 'bzip2', 'none']) AS compression,
       count(*) AS n_rows, count(DISTINCT payment_id) AS n_payments,
       count(*) - count(amount) AS n_null_amounts,
       (coalesce(sum(amount), 0) * 100)::BIGINT AS paid_cents, max(posted_at) AS last_posted_at
FROM payments
