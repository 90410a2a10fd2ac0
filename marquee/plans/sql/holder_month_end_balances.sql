SELECT h.rights_holder, h.month, count(*) AS titles, sum(s.positive) AS owed_to_date,
       sum(least(s.balance, 0)) AS unrecouped
FROM (
    SELECT rights_holder, CAST(unnest(generate_series(min(month), (SELECT max(month) FROM payments),
                                                      INTERVAL 1 MONTH)) AS DATE) AS month
    FROM payments GROUP BY rights_holder
) h
JOIN (
    SELECT *, lead(month) OVER (PARTITION BY region, rights_holder, title ORDER BY month) AS until
    FROM payments
) s ON s.rights_holder = h.rights_holder AND s.month <= h.month AND (s.until IS NULL OR h.month < s.until)
GROUP BY h.rights_holder, h.month
