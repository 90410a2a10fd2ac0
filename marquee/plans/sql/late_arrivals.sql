SELECT feed, report_month, sale_month, count(*) AS lines, sum(units) AS units
FROM (
    SELECT feed, units, CAST(date_trunc('month', sale_date) AS DATE) AS sale_month,
           CAST(regexp_extract(report_file, '(^|/)([0-9]{4}-[0-9]{2})/', 2) || '-01' AS DATE)
               AS report_month
    FROM sales WHERE sale_date IS NOT NULL
)
WHERE sale_month < report_month
GROUP BY feed, report_month, sale_month
