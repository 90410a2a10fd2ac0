SELECT * FROM accrual
