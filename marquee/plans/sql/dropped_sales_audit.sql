SELECT * FROM (
    SELECT feed, report_file, report_row, vendor_id, sale_date, country_code, currency, month,
        CASE
            WHEN NOT EXISTS (SELECT 1 FROM country_regions r WHERE r.country_code = p.country_code)
                THEN 'no_region'
            WHEN NOT EXISTS (
                SELECT 1 FROM country_regions r JOIN contract_months c ON c.region = r.region
                WHERE r.country_code = p.country_code AND c.vendor_id = p.vendor_id
                  AND c.month = p.month) THEN 'no_contract'
            WHEN NOT EXISTS (
                SELECT 1 FROM country_regions r JOIN contract_months c ON c.region = r.region
                JOIN tax_regimes t ON t.regime = c.regime
                WHERE r.country_code = p.country_code AND c.vendor_id = p.vendor_id
                  AND c.month = p.month AND t.year = p.year) THEN 'no_tax_rate'
            WHEN NOT EXISTS (
                SELECT 1 FROM rates x WHERE x.currency = p.currency AND x.month = p.month)
                THEN 'no_fx_rate'
        END AS reason
    FROM periods p
) WHERE reason IS NOT NULL
