-- The price records that have a string UserID and a number Price.
SELECT record_id, recorded_at, record ->> '$.UserID' AS user_id, try_cast(record ->> '$.Price' AS DOUBLE) AS price
FROM (SELECT *, try_cast(record_json AS JSON) AS record FROM price_records)
WHERE json_type(record, '$.UserID') = 'VARCHAR' AND json_type(record, '$.Price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
