-- DuckDB maps case one character at a time, so the sharp s is spelled out first.
SELECT product_id, upper(replace(product_name, 'ß', 'ss')) AS product_name, price, '20241230' AS inserted_date
FROM $valid_products
