SELECT feed, month, currency, count(*) AS lines, sum(units) AS units,
       sum(customer_price * units) AS customer_amount, sum(royalty_price * units) AS royalty_amount
FROM periods GROUP BY feed, month, currency
