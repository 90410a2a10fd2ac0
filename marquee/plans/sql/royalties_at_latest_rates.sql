, valued AS (
    SELECT w.*, r.rate, r.month AS rate_date,
           row_number() OVER (PARTITION BY w.line ORDER BY r.month DESC, r.rate DESC) AS place
    FROM (SELECT *, row_number() OVER () AS line FROM with_tax_rates) w
    LEFT JOIN rates r ON r.currency = w.currency AND r.rate IS NOT NULL AND r.month <= last_day(w.month)
)
SELECT feed, report_file, report_row, vendor_id, region, title, rights_holder, month, currency, rate, rate_date,
       CAST(date_diff('month', date_trunc('month', rate_date), month) AS INTEGER) AS rate_age_months,
       royalty_price * units * rate * (1 - commission)
           * (1 - CASE WHEN provider IN ('NET NOW', 'GVT') THEN brasil
                       WHEN provider IN ('APPLE', 'Google Play', 'YouTube') THEN offshore END) AS royalty
FROM valued WHERE place = 1
