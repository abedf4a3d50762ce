SELECT product_type_id, count(*) AS row_count, coalesce(sum(price), 0)::BIGINT AS total_price,
    list_reverse_sort(list_distinct(list(price)))[:3] AS top_prices
FROM product_snapshots
GROUP BY product_type_id
