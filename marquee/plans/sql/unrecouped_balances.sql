SELECT * FROM (
    SELECT region, rights_holder, title, max(month) AS last_month,
           arg_max(balance, month) AS balance, sum(recoupable) AS total_recoupable,
           sum(royalty) AS total_royalty
    FROM payments GROUP BY region, rights_holder, title
) WHERE balance < -1e-6
