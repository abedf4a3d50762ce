-- The types of the type file.
SELECT product_type_id, product_type FROM $parsed_type_lines WHERE status = 'valid'
