-- Each snapshot date but the first, with the one before it.
SELECT lag(snapshot_date) OVER (ORDER BY snapshot_date) AS earlier_day, snapshot_date AS later_day
FROM (SELECT DISTINCT snapshot_date FROM product_snapshots)
QUALIFY earlier_day IS NOT NULL
