SELECT product_id, snapshot_date, price,
    lag(snapshot_date) OVER by_day AS previous_date,
    lag(price) OVER by_day AS previous_price,
    CASE WHEN price > 550 THEN 'up' ELSE 'down' END AS direction
FROM $daily_rows
WHERE price IS NOT NULL
WINDOW by_day AS (PARTITION BY product_id ORDER BY snapshot_date)
QUALIFY (price > 550) <> (previous_price > 550)
