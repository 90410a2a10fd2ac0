SELECT month, title, rights_holder, sum(encoding) AS encoding, sum(media) AS media,
       sum(recoupable) AS recoupable
FROM costs
WHERE (recoupable IS NULL OR recoupable <> 0)
  AND month IS NOT NULL AND title IS NOT NULL AND rights_holder IS NOT NULL
GROUP BY month, title, rights_holder
