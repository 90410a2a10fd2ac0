-- stages: market_stages
SELECT city, statistic, value FROM complete
