-- stages: market_stages
SELECT statistic, measure, cities, r FROM pairs
