SELECT count(price) AS price_count,
    coalesce(sum(price), 0)::BIGINT AS total_price,
    coalesce(sum(price::HUGEINT * price), 0)::DECIMAL(38, 0) AS sum_of_squares
FROM product_snapshots
