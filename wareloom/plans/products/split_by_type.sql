SELECT
    CASE WHEN product_type_id IN (SELECT product_type_id FROM product_types)
         THEN 'type-' || product_type_id ELSE 'unmatched' END AS output_name,
    *
FROM products
