SELECT vendor_id FROM clean s
WHERE NOT EXISTS (SELECT 1 FROM title_contracts t WHERE t.vendor_identifier = s.vendor_id)
