WITH periods(anomes, method) AS (VALUES ('202412', 'slip'), ('202501', 'slip'), ('202501', 'debit'))
SELECT 'pay/anomes=' || anomes || '/pay_method=' || method AS period_id,
       payment_id, contract_id, paid_at, amount
FROM payments JOIN periods ON strftime(paid_at, '%Y%m') = anomes AND pay_method = method
