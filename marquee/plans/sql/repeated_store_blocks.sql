-- stages: market_stages
SELECT city, measure, count(*) AS rows, min(row_seq) AS kept_row_seq,
       arg_min_null(value, row_seq) AS kept_value
FROM (SELECT city, business_measure AS measure, row_seq, value FROM store_measures
      WHERE business_measure IN (SELECT measure FROM measures))
GROUP BY city, measure HAVING count(*) > 1
