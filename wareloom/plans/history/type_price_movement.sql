WITH daily AS $daily_rows
SELECT l.product_type_id, l.snapshot_date,
    count(*) AS matched_count,
    count(*) FILTER (l.price > e.price) AS raised_count,
    count(*) FILTER (l.price < e.price) AS lowered_count,
    geomean(l.price / e.price) AS price_index
FROM $adjacent_days
JOIN daily l ON l.snapshot_date = later_day
JOIN daily e ON e.snapshot_date = earlier_day AND e.product_id = l.product_id
WHERE e.price > 0 AND l.price > 0
GROUP BY l.product_type_id, l.snapshot_date
