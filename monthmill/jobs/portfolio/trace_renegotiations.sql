WITH RECURSIVE chains(contract_id, root_id, depth, root_signed_at) AS (
    SELECT contract_id, contract_id, 0, signed_at
    FROM credit_contracts c
    WHERE NOT EXISTS (FROM credit_contracts parent WHERE parent.contract_id = c.replaces_id)
    UNION ALL
    SELECT c.contract_id, root_id, depth + 1, root_signed_at
    FROM chains JOIN credit_contracts c ON c.replaces_id = chains.contract_id
)
SELECT contract_id, root_id, depth, root_signed_at,
       nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS chain_size
FROM credit_contracts LEFT JOIN chains USING (contract_id)
