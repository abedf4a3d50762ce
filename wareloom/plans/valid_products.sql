-- The products of the catalogue files.
SELECT product_id, product_name, product_type_id, price FROM $parsed_product_lines WHERE status = 'valid'
