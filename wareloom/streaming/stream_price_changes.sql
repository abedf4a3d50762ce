SELECT product_id, snapshot_date, price,
    lag(snapshot_date) OVER by_day AS previous_date,
    lag(price) OVER by_day AS previous_price
FROM (SELECT product_id, snapshot_date, max(price) AS price FROM product_snapshots GROUP BY ALL)
WHERE price IS NOT NULL
WINDOW by_day AS (PARTITION BY product_id ORDER BY snapshot_date)
QUALIFY price <> previous_price
