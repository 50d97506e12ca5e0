WITH current_snapshots AS (
    SELECT * FROM publico_layout9
    QUALIFY row_number() OVER (
        PARTITION BY contract_id, anomes ORDER BY loaded_at DESC, snapshot_id DESC) = 1
),
population AS (
    SELECT customer_id, anomes, max(days_past_due) > 0 AS is_late
    FROM current_snapshots
    WHERE customer_id IS NOT NULL AND days_past_due IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, scored.is_late, (scored.is_late <> later.is_late)::INT AS outcome
FROM (FROM population WHERE anomes = '202412') scored
LEFT JOIN (FROM population WHERE anomes = '202501') later USING (customer_id)
