SELECT vendor_identifier AS vendor_id, count(DISTINCT title) AS titles
FROM title_contracts GROUP BY vendor_identifier HAVING count(DISTINCT title) > 1
