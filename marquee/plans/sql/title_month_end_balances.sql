SELECT c.region, c.rights_holder, c.title, c.month,
       (SELECT arg_max(p.balance, p.month) FROM payments p
        WHERE p.region = c.region AND p.rights_holder = c.rights_holder AND p.title = c.title AND p.month <= c.month) AS balance,
       (SELECT arg_max(p.positive, p.month) FROM payments p
        WHERE p.region = c.region AND p.rights_holder = c.rights_holder AND p.title = c.title AND p.month <= c.month) AS owed_to_date,
       (SELECT coalesce(sum(p.payment_owed), 0) FROM payments p
        WHERE p.region = c.region AND p.rights_holder = c.rights_holder AND p.title = c.title AND p.month = c.month) AS payment_owed,
       (SELECT coalesce(sum(p.royalty), 0) FROM payments p
        WHERE p.region = c.region AND p.rights_holder = c.rights_holder AND p.title = c.title
          AND p.month BETWEEN c.month - INTERVAL 11 MONTH AND c.month) AS royalty_12m
FROM (
    SELECT region, rights_holder, title,
           CAST(unnest(generate_series(min(month), (SELECT max(month) FROM payments), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM payments GROUP BY region, rights_holder, title
) c
