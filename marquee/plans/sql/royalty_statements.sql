SELECT region, rights_holder, title, month, recoupable, royalty, diff, balance, positive,
       payment_owed, brl, mxn, payment_owed_brl, payment_owed_mxn
FROM balance_report
