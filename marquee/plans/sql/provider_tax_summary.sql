SELECT provider, year, count(*) AS lines, sum(net_revenue) AS net_revenue, sum(tax) AS tax
FROM taxed GROUP BY provider, year
