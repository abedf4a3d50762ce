-- The limit is kept as a fraction, so that comparisons with it are exact.
WITH RECURSIVE priced AS (FROM products WHERE product_type_id IS NOT NULL AND price IS NOT NULL),
steps AS (
    SELECT product_type_id, 0 AS step, count(*) AS low_count, 0::BIGINT AS high_count,
        sum(price) AS numerator, count(*)::HUGEINT AS denominator
    FROM priced
    GROUP BY product_type_id
    UNION ALL
    SELECT product_type_id, step + 1, lows, highs, low_sum * highs + high_sum * lows, 2 * lows * highs
    FROM (
        SELECT product_type_id, step, high_count,
            count(*) FILTER (NOT is_high) AS lows, sum(price) FILTER (NOT is_high) AS low_sum,
            count(*) FILTER (is_high) AS highs, sum(price) FILTER (is_high) AS high_sum
        FROM (SELECT *, price * denominator > numerator AS is_high FROM steps JOIN priced USING (product_type_id))
        GROUP BY product_type_id, step, high_count
    )
    WHERE highs <> high_count
)
SELECT DISTINCT ON (product_type_id) product_type_id, numerator / denominator AS price_limit, low_count, high_count
FROM steps
ORDER BY product_type_id, step DESC
