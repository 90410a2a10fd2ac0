-- stages: market_stages
SELECT CAST(row_number() OVER (ORDER BY round(abs(r), 6) DESC NULLS LAST, measure, statistic)
            AS INTEGER) AS rank,
       measure || ' vs. ' || statistic AS label, statistic, measure, r
FROM pairs
