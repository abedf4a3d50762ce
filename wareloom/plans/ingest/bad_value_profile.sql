SELECT bad_field,
    regexp_replace(regexp_replace(text, '[0-9]+', '9', 'g'), '\pL[\pL9 ]*', 'a', 'g') AS shape,
    count(*) AS line_count,
    min(text) AS example
FROM (
    SELECT bad_field,
        list_position(['product_id', 'product_name', 'product_type_id', 'price'], bad_field) AS place,
        regexp_replace(split(rtrim(line, ','), ',')[place], '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS text
    FROM $parsed_snapshot_lines
    WHERE status = 'bad'
)
GROUP BY bad_field, shape
