-- stages: market_stages
SELECT measure, statistic, r FROM (
    SELECT measure, statistic, r,
           row_number() OVER (PARTITION BY measure ORDER BY round(abs(r), 6) DESC, statistic) AS k
    FROM pairs WHERE r IS NOT NULL
) WHERE k = 1
