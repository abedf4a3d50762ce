SELECT user_id, date_trunc('hour', recorded_at) AS hour_start, count(*) AS record_count, sum(price) AS total_price
FROM (SELECT DISTINCT * FROM $valid_prices)
GROUP BY ALL
