SELECT month, count(*) AS ledger_rows, sum(payment_owed) AS payment_owed,
       sum(payment_owed_brl) AS payment_owed_brl, sum(payment_owed_mxn) AS payment_owed_mxn
FROM balance_report GROUP BY month
