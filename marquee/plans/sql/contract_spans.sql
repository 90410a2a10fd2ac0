SELECT vendor_id, region, rights_holder, title, regime, commission, min(month) AS first_month,
       max(month) AS last_month, count(*) AS months
FROM contract_months GROUP BY vendor_id, region, rights_holder, title, regime, commission
