-- The deliveries that hold a valid vote.
SELECT vote_id, created_at, post_id, vote_type_id, delivery_id
FROM (
    SELECT delivery_id,
        try_cast(record_json AS JSON) AS record,
        [CASE WHEN json_type(v) = 'VARCHAR' THEN v ->> '$' END
         FOR v IN json_extract(record, ['$.id', '$.post_id', '$.vote_type_id', '$.creation_date'])] AS texts,
        [CASE WHEN regexp_full_match(t, '[0-9]{1,18}') THEN t::BIGINT END FOR t IN texts] AS numbers,
        numbers[1] AS vote_id,
        numbers[2] AS post_id,
        numbers[3] AS vote_type_id,
        try_strptime(texts[4], '%Y-%m-%d %H:%M:%S UTC') AS created_at
    FROM vote_records
)
WHERE vote_id + post_id + vote_type_id IS NOT NULL AND strftime(created_at, '%Y-%m-%d %H:%M:%S UTC') = texts[4]
