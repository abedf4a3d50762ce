SELECT coalesce(sum(price), 0)::BIGINT AS total_price FROM product_snapshots
