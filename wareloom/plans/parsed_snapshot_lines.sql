-- Snapshot lines have the format of product lines.
WITH product_lines AS (SELECT * FROM snapshot_lines)
SELECT * FROM $parsed_product_lines
