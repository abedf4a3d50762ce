SELECT user_id, count(*) AS record_count, sum(price) AS total_price, avg(price) AS mean_price,
    max(price) AS max_price
FROM (SELECT DISTINCT * FROM $valid_prices)
GROUP BY user_id
