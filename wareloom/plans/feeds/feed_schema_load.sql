WITH prices AS (
    SELECT record_id, try_cast(record_json AS JSON) AS record,
        if(json_type(record, '$.UserID') = 'VARCHAR', record ->> '$.UserID', NULL) AS user_id,
        if(json_type(record, '$.Price') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
           try_cast(round(try_cast(record ->> '$.Price' AS DECIMAL(38, 20)), 2) AS DECIMAL(12, 2)), NULL) AS price,
        record ->> '$.Channel' AS channel,
        CASE WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
             WHEN user_id IS NULL THEN 'UserID'
             WHEN price IS NULL THEN 'Price'
             WHEN channel NOT IN ('web', 'app', 'store') THEN 'Channel' END AS fault
    FROM price_records
),
votes AS (
    SELECT delivery_id,
        [if(json_type(record, path) = 'VARCHAR' AND regexp_full_match(record ->> path, '[0-9]{1,18}'),
            try_cast(record ->> path AS BIGINT), NULL) FOR path IN ['$.id', '$.post_id', '$.vote_type_id']] AS ids,
        record ->> '$.creation_date' AS written,
        try_strptime(written, '%Y-%m-%d %H:%M:%S UTC') AS created,
        CASE WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
             WHEN ids[1] IS NULL THEN 'id'
             WHEN strftime(created, '%Y-%m-%d %H:%M:%S UTC') IS DISTINCT FROM written OR year(created) < 1
                THEN 'creation_date'
             WHEN ids[2] IS NULL THEN 'post_id'
             WHEN ids[3] IS NULL THEN 'vote_type_id' END AS fault
    FROM (SELECT delivery_id, try_cast(record_json AS JSON) AS record FROM vote_records)
)
SELECT 'price_records' AS table_name, record_id AS source_id, fault,
    if(fault IS NULL, {'UserID': user_id, 'Price': price, 'Channel': channel}, NULL) AS price_record
FROM prices
UNION ALL BY NAME
SELECT 'vote_records' AS table_name, delivery_id AS source_id, fault,
    if(fault IS NULL, {'id': ids[1], 'creation_date': created, 'post_id': ids[2], 'vote_type_id': ids[3]}, NULL)
        AS vote_record
FROM votes
