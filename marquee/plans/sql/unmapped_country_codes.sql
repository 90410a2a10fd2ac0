SELECT country_code, count(*) AS lines FROM periods p
WHERE NOT EXISTS (SELECT 1 FROM country_regions r WHERE r.country_code = p.country_code)
GROUP BY country_code
