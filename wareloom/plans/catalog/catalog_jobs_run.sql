WITH t AS $valid_types, p AS $valid_products, s AS $valid_snapshots,
newest AS (SELECT * FROM s WHERE snapshot_date = (SELECT max(snapshot_date) FROM snapshot_lines))
SELECT 'catalog_export' AS job_name, 'main' AS output_name, count(*) AS row_count FROM p
UNION ALL SELECT 'catalog_search', 'main', count(*) FROM p WHERE starts_with(lower(product_name), 'rice')
UNION ALL SELECT 'catalog_join', 'main', count(*) FROM t RIGHT JOIN p USING (product_type_id)
UNION ALL SELECT 'catalog_four_joins', 'inner', count(*) FROM t JOIN p USING (product_type_id)
UNION ALL SELECT 'catalog_four_joins', 'left', count(*) FROM t LEFT JOIN p USING (product_type_id)
UNION ALL SELECT 'catalog_four_joins', 'right', count(*) FROM t RIGHT JOIN p USING (product_type_id)
UNION ALL SELECT 'catalog_four_joins', 'full', count(*) FROM t FULL JOIN p USING (product_type_id)
UNION ALL SELECT 'catalog_by_type', 'main', count(*) FROM t JOIN p USING (product_type_id)
UNION ALL SELECT 'type_totals', 'main', count(*) FROM t
UNION ALL SELECT 'above_average', 'main', count(*) FROM p WHERE price >= (SELECT avg(price) FROM p)
UNION ALL SELECT 'catalog_lookup', 'main', count(*) FROM p JOIN $type_labels USING (product_type_id)
UNION ALL SELECT 'snapshot_union', 'main', count(*) FROM s
UNION ALL SELECT 'snapshot_merge', 'main', count(DISTINCT product_id) FROM s
UNION ALL SELECT 'price_split', '1', count(*) FROM newest WHERE price > 550
UNION ALL SELECT 'price_split', '2', count(*) FROM newest WHERE price <= 550
