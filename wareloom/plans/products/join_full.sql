SELECT lhs, rhs
FROM (SELECT t AS lhs FROM product_types t)
FULL JOIN (SELECT p AS rhs FROM products p) ON lhs.product_type_id = rhs.product_type_id
