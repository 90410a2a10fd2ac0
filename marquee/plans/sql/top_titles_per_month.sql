SELECT month, CAST(rank AS INTEGER) AS rank, title, net_revenue FROM (
    SELECT month, title, net_revenue,
           row_number() OVER (PARTITION BY month ORDER BY round(net_revenue, 6) DESC, title) AS rank
    FROM (SELECT month, title, sum(net_revenue) AS net_revenue FROM split
          WHERE net_revenue IS NOT NULL GROUP BY month, title)
) WHERE rank <= 10
