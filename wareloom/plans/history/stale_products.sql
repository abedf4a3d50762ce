WITH days AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date DESC) - 1 AS missed_snapshots
    FROM (SELECT DISTINCT snapshot_date FROM product_snapshots)
)
SELECT product_id, product_name, product_type_id, price, snapshot_date AS last_seen, missed_snapshots
FROM $newest_rows JOIN days USING (snapshot_date)
WHERE missed_snapshots > 0
