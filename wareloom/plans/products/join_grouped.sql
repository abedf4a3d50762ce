WITH lines AS (
    SELECT product_type_id,
        concat_ws(
            ',', product_id, coalesce(product_name, 'null'), coalesce(price::VARCHAR, 'null'),
            coalesce(product_type, 'null')
        ) AS line
    FROM product_types JOIN products USING (product_type_id)
)
SELECT product_type_id, (row_no - 1) // 1000 + 1 AS page_no, (row_count - 1) // 1000 + 1 AS page_count,
    count(*) AS line_count, string_agg(line, chr(10) ORDER BY line) AS listing
FROM (
    SELECT *,
        count(*) OVER (PARTITION BY product_type_id) AS row_count,
        row_number() OVER (PARTITION BY product_type_id ORDER BY line) AS row_no
    FROM lines
)
GROUP BY ALL
