SELECT concat_ws(',', CASE WHEN grouping(region) = 0 THEN 'region' END,
                 CASE WHEN grouping(rights_holder) = 0 THEN 'rights_holder' END,
                 CASE WHEN grouping(title) = 0 THEN 'title' END,
                 CASE WHEN grouping(month) = 0 THEN 'month' END,
                 CASE WHEN grouping(product_type) = 0 THEN 'product_type' END) AS level,
       region, rights_holder, title, month, product_type, count(*) AS lines, sum(units) AS units,
       sum(net_revenue) AS net_revenue, sum(royalty) AS royalty
FROM split
GROUP BY ROLLUP (region, rights_holder, title), CUBE (month, product_type)
HAVING count(*) > 0
