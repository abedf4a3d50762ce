WITH RECURSIVE priced AS (FROM products WHERE product_type_id IS NOT NULL AND price IS NOT NULL),
tiers AS (
    SELECT product_type_id, 1 AS tier, count(*) AS row_count, min(price) AS min_price, sum(price) AS total
    FROM priced
    GROUP BY product_type_id
    UNION ALL
    SELECT product_type_id, tier + 1, count(*), min(price), sum(price)
    FROM tiers JOIN priced USING (product_type_id)
    WHERE price * row_count >= total AND min_price * row_count < total
    GROUP BY product_type_id, tier
)
SELECT product_type_id, tier, row_count, min_price, total / row_count AS mean_price FROM tiers
