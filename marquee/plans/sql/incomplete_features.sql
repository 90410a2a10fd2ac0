-- stages: market_stages
SELECT statistic FROM incomplete
