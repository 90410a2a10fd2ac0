-- stages: market_stages
SELECT f.city, f.features, l.value AS label
FROM (SELECT city, list(value ORDER BY statistic) AS features FROM normalized
      WHERE value IS NOT NULL GROUP BY city) f
JOIN store_long l ON l.city = f.city AND l.measure = 'Faturamento' AND l.value IS NOT NULL
