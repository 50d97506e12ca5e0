WITH current_snapshots AS (
    SELECT * FROM publico_layout9
    QUALIFY row_number() OVER (
        PARTITION BY contract_id, anomes ORDER BY loaded_at DESC, snapshot_id DESC) = 1
)
SELECT anomes, if(days_past_due > 0, 'em_atraso', 'em_dia') AS audience,
       list((balance * 100)::BIGINT ORDER BY balance) AS balances_cents
FROM current_snapshots
WHERE balance IS NOT NULL AND days_past_due IS NOT NULL
GROUP BY ALL
