SELECT * FROM (
    SELECT *, CASE
        WHEN vendor_identifier IS NULL OR region IS NULL OR rights_holder IS NULL OR title IS NULL
             OR regime IS NULL OR commission IS NULL THEN 'null_key'
        WHEN fiscal_start IS NULL AND end_date IS NULL THEN 'no_dates'
        WHEN end_date < fiscal_start THEN 'reversed'
        WHEN fiscal_start IS NULL OR end_date IS NULL THEN 'open_end'
    END AS reason
    FROM title_contracts
) WHERE reason IS NOT NULL
