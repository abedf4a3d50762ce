WITH starts AS (
    SELECT *, (product_name, product_type_id, price) AS version
    FROM $daily_rows
    QUALIFY version IS DISTINCT FROM lag(version) OVER (PARTITION BY product_id ORDER BY snapshot_date)
)
SELECT product_id, (row_number() OVER by_day)::INTEGER AS version_no, product_name, product_type_id, price,
    snapshot_date AS valid_from, lead(snapshot_date) OVER by_day AS valid_to
FROM starts
WINDOW by_day AS (PARTITION BY product_id ORDER BY snapshot_date)
