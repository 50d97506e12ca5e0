SELECT unnest(['csv', 'json']) AS file_format, contract_id, customer_id, signed_at, principal,
       notes, strftime(signed_at, '%Y%m') AS anomes
FROM credit_contracts
WHERE anomes IN ('202411', '202412', '202501')
