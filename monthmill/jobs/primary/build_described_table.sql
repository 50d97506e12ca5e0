WITH pooled AS (
    SELECT 9 AS layout, snapshot_id, contract_id, customer_id, anomes, product_code, days_past_due,
           (balance * 100)::BIGINT AS balance_cents, loaded_at
    FROM publico_layout9
    UNION ALL
    SELECT 7, row_id, contract_no, client_no, ref_month::VARCHAR, rtrim(product, ' '), days_late,
           balance_cents, load_ts
    FROM publico_layout7
),
kept AS (
    SELECT * FROM pooled
    QUALIFY row_number() OVER (
        PARTITION BY contract_id, anomes ORDER BY layout DESC, loaded_at DESC, snapshot_id DESC) = 1
),
exposure AS (
    SELECT customer_id, anomes, count(*) AS n_contracts,
           count(*) FILTER (days_past_due > 30) AS n_late_contracts,
           coalesce(sum(balance_cents), 0)::BIGINT AS balance_cents,
           coalesce(sum(balance_cents) FILTER (product_family IN ('home', 'vehicle')), 0)::BIGINT
               AS secured_cents
    FROM kept LEFT JOIN credit_products USING (product_code)
    WHERE customer_id IS NOT NULL AND anomes IN ('202411', '202412', '202501')
    GROUP BY customer_id, anomes
)
SELECT customer_id,
       (SELECT lower(trim(segment, ' ')) FROM customer_versions v
        WHERE v.customer_id = e.customer_id AND valid_from < DATE '2025-01-01'
        ORDER BY valid_from DESC, version_id DESC LIMIT 1) AS segment,
       n_contracts, n_late_contracts, balance_cents, secured_cents,
       (SELECT (coalesce(sum(amount), 0) * 100)::BIGINT
        FROM (SELECT DISTINCT * FROM payments) JOIN credit_contracts c USING (contract_id)
        WHERE c.customer_id = e.customer_id AND strftime(paid_at, '%Y%m') = e.anomes) AS paid_cents,
       (SELECT count(DISTINCT event_id) FROM web_events w
        WHERE w.customer_id = e.customer_id AND strftime(event_ts, '%Y%m') = e.anomes) AS n_events,
       anomes
FROM exposure e
