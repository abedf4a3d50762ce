SELECT record ->> '$.id' AS id, record ->> '$.creation_date' AS creation_date, record ->> '$.post_id' AS post_id,
    record ->> '$.vote_type_id' AS vote_type_id
FROM (
    SELECT try_cast(record_json AS JSON) AS record,
        json_type(record, ['$.id', '$.creation_date', '$.post_id', '$.vote_type_id']) AS kinds
    FROM vote_records
)
WHERE json_type(record) = 'OBJECT' AND [kind FOR kind IN kinds IF kind NOT IN ('VARCHAR', 'NULL')] = []
