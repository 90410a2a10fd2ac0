SELECT coalesce(a.region, l.region) AS region,
       coalesce(a.rights_holder, l.rights_holder) AS rights_holder,
       coalesce(a.title, l.title) AS title, coalesce(a.month, l.month) AS month,
       a.accrual_royalty, l.royalty AS ledger_royalty,
       coalesce(l.royalty, 0) - coalesce(a.accrual_royalty, 0) AS difference
FROM (SELECT region, rights_holder, title, month, sum(royalty) AS accrual_royalty
      FROM accrual GROUP BY region, rights_holder, title, month) a
FULL OUTER JOIN ledger l
  ON a.region = l.region AND a.rights_holder = l.rights_holder AND a.title = l.title
 AND a.month = l.month
WHERE abs(coalesce(l.royalty, 0) - coalesce(a.accrual_royalty, 0)) > 1e-6
