-- The ids of the type file that have exactly one label.
SELECT product_type_id, any_value(product_type) AS product_type
FROM $valid_types
GROUP BY product_type_id
HAVING count(DISTINCT product_type) = 1
