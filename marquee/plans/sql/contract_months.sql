SELECT * FROM contract_months
