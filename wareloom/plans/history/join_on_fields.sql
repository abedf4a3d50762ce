SELECT b.product_id AS base_id, b.price AS base_price, s.product_id, s.snapshot_date, s.price,
    s.price::BIGINT - b.price AS price_change
FROM products b JOIN product_snapshots s ON b.product_id = s.product_id
