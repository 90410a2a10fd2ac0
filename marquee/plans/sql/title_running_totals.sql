SELECT title, month, units, net_revenue,
       sum(units) OVER (PARTITION BY title ORDER BY month) AS unit_balance,
       sum(net_revenue) OVER (PARTITION BY title ORDER BY month) AS revenue_balance
FROM (SELECT title, month, sum(units) AS units, sum(net_revenue) AS net_revenue
      FROM split GROUP BY title, month)
