SELECT product_type_id, count(*) AS row_count, count(price) AS price_count,
    min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price, median(price::DOUBLE) AS median_price
FROM products
GROUP BY product_type_id
