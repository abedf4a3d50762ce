WITH RECURSIVE
days AS (
    SELECT product_id, snapshot_date, max(price) AS price,
        row_number() OVER (PARTITION BY product_id ORDER BY snapshot_date) AS step
    FROM product_snapshots WHERE price > 0 GROUP BY product_id, snapshot_date
),
walk AS (
    SELECT product_id, 0::BIGINT AS step, NULL::INTEGER AS earlier,
        coalesce((SELECT max(price) FROM products WHERE product_id = days.product_id AND price > 0), price) AS anchor
    FROM days WHERE step = 1
    UNION ALL
    SELECT days.product_id, days.step, anchor, if(10 * abs(price::BIGINT - anchor) > anchor, price, anchor)
    FROM walk JOIN days ON days.product_id = walk.product_id AND days.step = walk.step + 1
)
SELECT product_id, (row_number() OVER (PARTITION BY product_id ORDER BY step))::INTEGER AS alert_no, snapshot_date,
    earlier AS reference_price, price
FROM walk JOIN days USING (product_id, step)
WHERE earlier <> anchor
