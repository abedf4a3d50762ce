SELECT product_type_id, product_type,
    count(*) AS product_count,
    sum(price)::BIGINT AS total_price,
    count(*) FILTER (price > 550) AS high_count,
    count(*) FILTER (reaches_mean) AS above_average_count
FROM (SELECT *, price * count(*) OVER () >= sum(price) OVER () AS reaches_mean FROM $merged_lines)
LEFT JOIN $type_labels USING (product_type_id)
GROUP BY ALL
