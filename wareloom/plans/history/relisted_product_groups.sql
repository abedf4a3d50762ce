WITH RECURSIVE listings AS (
    SELECT DISTINCT product_id, product_type_id,
        upper(replace(regexp_replace(product_name, '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g'), 'ß', 'ss')) AS name
    FROM product_snapshots
    WHERE product_type_id IS NOT NULL AND name <> ''
),
anchored AS (SELECT product_id, min(product_id) OVER (PARTITION BY product_type_id, name) AS anchor FROM listings),
links (one, other) AS (SELECT product_id, anchor FROM anchored UNION SELECT anchor, product_id FROM anchored),
reached (product_id, origin) AS (
    SELECT DISTINCT product_id, product_id FROM product_snapshots
    UNION
    SELECT other, origin FROM reached JOIN links ON one = product_id WHERE origin < other
)
SELECT product_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY product_id
