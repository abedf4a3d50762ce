SELECT table_name, source_file, line_no, line, bad_field
FROM (
    SELECT 'product_lines' AS table_name, * FROM $parsed_product_lines
    UNION ALL BY NAME SELECT 'snapshot_lines' AS table_name, * FROM $parsed_snapshot_lines
    UNION ALL BY NAME SELECT 'product_type_lines' AS table_name, * FROM $parsed_type_lines
)
WHERE status = 'bad'
