WITH bad_lines AS (
    SELECT source_file, line_no, snapshot_date, replace(line, chr(160), ' ') AS spaced,
        split(if(contains(spaced, ','), spaced, replace(spaced, ';', ',')), '"') AS parts
    FROM $parsed_snapshot_lines
    WHERE status = 'bad'
),
product_lines AS (
    SELECT source_file, line_no, snapshot_date, array_to_string(
        [if(place % 2 = 0 AND place < len(parts), replace(part, ',', ''), part) FOR part, place IN parts], '"'
    ) AS line
    FROM bad_lines
),
replayed AS (SELECT * FROM $parsed_product_lines)
SELECT source_file, line_no, snapshot_date, if(status = 'valid', 'recovered', status) AS outcome,
    if(status = 'valid', product_id, NULL) AS product_id,
    if(status = 'valid', product_name, NULL) AS product_name,
    if(status = 'valid', product_type_id, NULL) AS product_type_id,
    if(status = 'valid', price, NULL) AS price
FROM replayed
