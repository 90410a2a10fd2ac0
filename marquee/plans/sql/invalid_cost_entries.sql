SELECT * FROM (
    SELECT *, CASE
        WHEN entry_date IS NULL THEN 'no_date'
        WHEN vendor_identifier IS NULL OR title IS NULL OR rights_holder IS NULL
             OR region IS NULL THEN 'null_key'
        WHEN encoding_usd IS NULL OR media_usd IS NULL THEN 'blank_part'
        WHEN encoding_usd + media_usd = 0 THEN 'zero_total'
    END AS reason
    FROM recoup_costs
) WHERE reason IS NOT NULL
