SELECT regime, year, count(*) AS lines FROM contracted c
WHERE NOT EXISTS (SELECT 1 FROM tax_regimes t WHERE t.regime = c.regime AND t.year = c.year)
GROUP BY regime, year
