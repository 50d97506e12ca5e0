SELECT * FROM credit_contracts
