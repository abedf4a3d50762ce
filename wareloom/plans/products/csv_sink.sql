SELECT concat_ws(
    ',', product_id, coalesce(product_name, 'null'), coalesce(product_type_id::VARCHAR, 'null'),
    coalesce(price::VARCHAR, 'null')
) AS line
FROM products
WHERE regexp_matches(product_name, '[,\r\n]') IS NOT TRUE
