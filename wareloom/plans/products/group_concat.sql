SELECT product_name, count(*) AS line_count, string_agg(line, chr(10) ORDER BY line) AS listing
FROM (
    SELECT product_name,
        concat_ws(',', product_id, coalesce(product_type_id::VARCHAR, 'null'), coalesce(price::VARCHAR, 'null')) AS line
    FROM products
)
GROUP BY product_name
