SELECT product_id, upper(replace(p.product_name, 'ß', 'ss')) AS product_name, price, '20241230' AS inserted_date
FROM $valid_products p
WHERE starts_with(lower(p.product_name), 'rice')
