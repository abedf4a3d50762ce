WITH daily AS $daily_rows, days AS $adjacent_days,
earlier AS (FROM daily JOIN days ON snapshot_date = earlier_day),
later AS (FROM daily JOIN days ON snapshot_date = later_day),
changes AS (
    SELECT later_day, e.snapshot_date IS NULL AS is_new, l.snapshot_date IS NULL AS is_gone,
        e.product_type_id AS old_type, l.product_type_id AS new_type, old_type IS DISTINCT FROM new_type AS moved,
        e.price::BIGINT AS old_price, l.price::BIGINT AS new_price
    FROM earlier e FULL JOIN later l USING (product_id, later_day)
    WHERE is_new OR is_gone OR moved OR old_price IS DISTINCT FROM new_price
),
bookings (product_type_id, snapshot_date, cause, amount) AS (
    SELECT old_type, later_day, if(is_gone, 'removed', if(moved, 'moved_out', 'repriced')), -old_price
    FROM changes WHERE NOT is_new
    UNION ALL
    SELECT new_type, later_day, if(is_new, 'added', if(moved, 'moved_in', 'repriced')), new_price
    FROM changes WHERE NOT is_gone
)
SELECT product_type_id, snapshot_date,
    coalesce(sum(amount) FILTER (cause = 'added'), 0)::BIGINT AS added,
    coalesce(sum(amount) FILTER (cause = 'removed'), 0)::BIGINT AS removed,
    coalesce(sum(amount) FILTER (cause = 'moved_in'), 0)::BIGINT AS moved_in,
    coalesce(sum(amount) FILTER (cause = 'moved_out'), 0)::BIGINT AS moved_out,
    coalesce(sum(amount) FILTER (cause = 'repriced'), 0)::BIGINT AS repriced,
    coalesce(sum(amount), 0)::BIGINT AS total_change
FROM bookings
GROUP BY product_type_id, snapshot_date
