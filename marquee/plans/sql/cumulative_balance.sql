SELECT * FROM balances
