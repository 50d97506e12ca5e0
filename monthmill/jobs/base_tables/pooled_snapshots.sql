SELECT * FROM (
    SELECT 9 AS layout, snapshot_id, contract_id, customer_id, anomes, product_code, days_past_due,
           balance, loaded_at
    FROM main.publico_layout9
    UNION ALL
    SELECT 7, row_id, contract_no, client_no, ref_month::VARCHAR, rtrim(product, ' '), days_late,
           balance_cents::DECIMAL(19, 0) * 0.01, load_ts
    FROM publico_layout7
)
QUALIFY row_number() OVER (
    PARTITION BY contract_id, anomes ORDER BY layout DESC, loaded_at DESC, snapshot_id DESC) = 1
