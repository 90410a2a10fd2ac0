SELECT currency, month, count(*) AS lines FROM with_tax_rates w
WHERE NOT EXISTS (SELECT 1 FROM rates r WHERE r.currency = w.currency AND r.month = w.month)
GROUP BY currency, month
