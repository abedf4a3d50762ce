WITH p AS $valid_products
SELECT product_type_id, product_type AS product_type_name,
    (SELECT coalesce(sum(price), 0) FROM p WHERE p.product_type_id = t.product_type_id)::DOUBLE AS total_price
FROM $valid_types t
