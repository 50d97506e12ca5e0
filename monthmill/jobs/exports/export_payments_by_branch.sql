SELECT payment_id, contract_id, paid_at, amount, strftime(paid_at, '%Y%m') AS anomes,
       nullif(branch_code, '') AS branch_code
FROM payments
