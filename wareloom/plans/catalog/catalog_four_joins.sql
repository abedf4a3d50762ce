WITH t AS $valid_types, p AS $valid_products
SELECT join_kind, product_id, product_name, price, product_type
FROM (
    SELECT 'inner' AS join_kind, * FROM t JOIN p USING (product_type_id)
    UNION ALL SELECT 'left', * FROM t LEFT JOIN p USING (product_type_id)
    UNION ALL SELECT 'right', * FROM t RIGHT JOIN p USING (product_type_id)
    UNION ALL SELECT 'full', * FROM t FULL JOIN p USING (product_type_id)
)
