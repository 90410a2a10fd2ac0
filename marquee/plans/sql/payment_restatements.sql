SELECT *, payment_owed - coalesce(first_stated, 0) AS difference FROM (
    SELECT p.region, p.rights_holder, p.title, p.month,
           CASE WHEN count(e.month) FILTER (WHERE e.month = p.month) > 0
                THEN greatest(sum(e.amount), 0)
                     - greatest(coalesce(sum(e.amount) FILTER (WHERE e.month < p.month), 0), 0)
           END AS first_stated,
           any_value(p.payment_owed) AS payment_owed
    FROM payments p
    LEFT JOIN (
        SELECT region, rights_holder, title, month, coalesce(royalty, 0) AS amount,
               TRY_CAST(regexp_extract(report_file, '(^|/)([0-9]{4}-[0-9]{2})/', 2) || '-01' AS DATE)
                   AS reported
        FROM split
        UNION ALL
        SELECT region, rights_holder, title, month, coalesce(recoupable, 0), NULL FROM costs
    ) e ON e.region = p.region AND e.rights_holder = p.rights_holder AND e.title = p.title
       AND e.month <= p.month AND (e.reported IS NULL OR e.reported <= p.month)
    GROUP BY p.region, p.rights_holder, p.title, p.month
) WHERE abs(payment_owed - coalesce(first_stated, 0)) > 1e-6
