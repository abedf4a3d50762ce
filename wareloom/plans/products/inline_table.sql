SELECT band, min_price, max_price, count(price) AS product_count, coalesce(sum(price), 0)::BIGINT AS total_price
FROM (
    VALUES ('free', 0, 0), ('budget', 1, 100), ('standard', 101, 550), ('premium', 551, 10000000),
        ('suspect', 10000001, 2147483647)
) bands (band, min_price, max_price)
LEFT JOIN products ON price BETWEEN min_price AND max_price
GROUP BY ALL
