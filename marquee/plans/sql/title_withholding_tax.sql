SELECT t.region, t.rights_holder, t.title, t.year, sum(t.net_revenue) AS net_revenue, sum(t.tax) AS regime_tax,
       sum(t.net_revenue * CASE WHEN t.provider IS NOT DISTINCT FROM 'NET NOW' THEN c.now_tax ELSE c.tax_withholding END) AS withholding_tax,
       sum(t.net_revenue) FILTER (WHERE CASE WHEN t.provider IS NOT DISTINCT FROM 'NET NOW' THEN c.now_tax ELSE c.tax_withholding END IS NULL)
           AS unrated_revenue
FROM taxed t
JOIN (SELECT vendor_identifier, region, rights_holder, title, regime, commission, max(now_tax) AS now_tax, max(tax_withholding) AS tax_withholding
      FROM title_contracts GROUP BY ALL) c
  ON c.vendor_identifier = t.vendor_id AND c.region = t.region AND c.rights_holder = t.rights_holder AND c.title = t.title
 AND c.regime = t.regime AND c.commission = t.commission
GROUP BY t.region, t.rights_holder, t.title, t.year
