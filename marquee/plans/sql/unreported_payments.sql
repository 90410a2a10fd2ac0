SELECT * FROM (
    SELECT region, rights_holder, title, month, balance, payment_owed,
           month NOT IN (SELECT month FROM rates WHERE currency = 'BRL' AND month IS NOT NULL) AS missing_brl,
           month NOT IN (SELECT month FROM rates WHERE currency = 'MXN' AND month IS NOT NULL) AS missing_mxn
    FROM payments
) WHERE missing_brl OR missing_mxn
