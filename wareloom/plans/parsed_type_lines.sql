-- Every line of product_type_lines with its typed fields, its status and the leftmost field at fault.
SELECT * EXCLUDE (fields),
    CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+') THEN try_cast(fields[1] AS BIGINT) END AS product_type_id,
    fields[2] AS product_type,
    CASE WHEN product_type_id IS NULL THEN 'product_type_id'
         WHEN product_type IS NULL THEN 'product_type' END AS bad_field,
    CASE WHEN regexp_full_match(line, '[\x00-\x20]*') THEN 'skipped'
         WHEN contains(line, 'ProductTypeId, ProductType') THEN 'skipped'
         WHEN bad_field IS NULL THEN 'valid' ELSE 'bad' END AS status
FROM (
    SELECT *,
        [regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') FOR f IN split(rtrim(line, ','), ',')] AS fields
    FROM product_type_lines
)
