-- Every line of product_lines with its typed fields, its status and the leftmost field at fault.
SELECT * EXCLUDE (fields, integers),
    try_cast(integers[1] AS BIGINT) AS product_id,
    fields[2] AS product_name,
    try_cast(integers[3] AS BIGINT) AS product_type_id,
    try_cast(integers[4] AS INTEGER) AS price,
    CASE WHEN product_id IS NULL THEN 'product_id'
         WHEN product_name IS NULL THEN 'product_name'
         WHEN product_type_id IS NULL THEN 'product_type_id'
         WHEN price IS NULL THEN 'price' END AS bad_field,
    CASE WHEN regexp_full_match(line, '[\x00-\x20]*') THEN 'skipped'
         WHEN contains(line, 'ProductId, ProductName, ProductTypeId, Price') THEN 'skipped'
         WHEN bad_field IS NULL THEN 'valid' ELSE 'bad' END AS status
FROM (
    SELECT *,
        [regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') FOR f IN split(rtrim(line, ','), ',')] AS fields,
        [CASE WHEN regexp_full_match(f, '[+-]?[0-9]+') THEN f END FOR f IN fields] AS integers
    FROM product_lines
)
