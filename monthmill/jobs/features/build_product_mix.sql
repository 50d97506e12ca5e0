WITH current_snapshots AS (
    SELECT * FROM publico_layout9
    QUALIFY row_number() OVER (
        PARTITION BY contract_id, anomes ORDER BY loaded_at DESC, snapshot_id DESC) = 1
),
holdings AS (
    SELECT s.customer_id, anomes, product_family, monthly_rate,
           (coalesce(balance, 0) * 100)::BIGINT AS cents
    FROM current_snapshots s
    LEFT JOIN credit_products USING (product_code)
    LEFT JOIN credit_contracts USING (contract_id)
    WHERE s.customer_id IS NOT NULL
)
SELECT customer_id,
       sum(if(product_family = 'personal', cents, 0))::BIGINT AS personal_cents,
       sum(if(product_family = 'vehicle', cents, 0))::BIGINT AS vehicle_cents,
       sum(if(product_family = 'card', cents, 0))::BIGINT AS card_cents,
       sum(if(product_family = 'payroll', cents, 0))::BIGINT AS payroll_cents,
       sum(if(product_family = 'home', cents, 0))::BIGINT AS home_cents,
       sum(cents)::BIGINT - personal_cents - vehicle_cents - card_cents - payroll_cents - home_cents
           AS other_cents,
       sum(cents * monthly_rate) FILTER (cents > 0)
           / sum(cents) FILTER (cents > 0 AND monthly_rate IS NOT NULL) AS weighted_rate,
       anomes
FROM holdings
GROUP BY customer_id, anomes
