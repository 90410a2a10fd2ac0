SELECT vendor_id, region, month,
       count(DISTINCT (rights_holder, title, regime, commission)) AS contracts
FROM contract_months GROUP BY vendor_id, region, month
HAVING count(DISTINCT (rights_holder, title, regime, commission)) > 1
