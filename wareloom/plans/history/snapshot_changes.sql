WITH daily AS $daily_rows, days AS $adjacent_days,
earlier AS (FROM daily JOIN days ON snapshot_date = earlier_day),
later AS (FROM daily JOIN days ON snapshot_date = later_day)
SELECT product_id, later_day AS snapshot_date,
    CASE WHEN e.snapshot_date IS NULL THEN 'added'
         WHEN l.snapshot_date IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    e.product_name AS old_name, e.product_type_id AS old_type_id, e.price AS old_price,
    l.product_name AS new_name, l.product_type_id AS new_type_id, l.price AS new_price
FROM earlier e FULL JOIN later l USING (product_id, later_day)
WHERE change_kind <> 'changed'
    OR old_name IS DISTINCT FROM new_name
    OR old_type_id IS DISTINCT FROM new_type_id
    OR old_price IS DISTINCT FROM new_price
