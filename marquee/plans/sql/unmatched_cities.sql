-- stages: market_stages
SELECT coalesce(a.city, b.city) AS city, a.city IS NOT NULL AS in_statistics,
       b.city IS NOT NULL AS in_stores
FROM (SELECT DISTINCT city FROM city_statistics) a
FULL OUTER JOIN (SELECT DISTINCT city FROM store_measures) b ON a.city = b.city
WHERE a.city IS NULL OR b.city IS NULL
