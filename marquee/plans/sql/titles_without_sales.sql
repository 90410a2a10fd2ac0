SELECT vendor_identifier AS vendor_id FROM title_contracts t
WHERE NOT EXISTS (SELECT 1 FROM clean s WHERE s.vendor_id = t.vendor_identifier)
