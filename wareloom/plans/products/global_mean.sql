SELECT count(price) AS price_count, avg(price) AS mean_price FROM products
