SELECT feed, report_file, report_row, count(*) AS copies
FROM sales GROUP BY feed, report_file, report_row HAVING count(*) > 1
