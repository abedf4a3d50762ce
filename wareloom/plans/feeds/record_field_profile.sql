WITH records AS (
    SELECT 'price_records' AS table_name, try_cast(record_json AS JSON) AS record FROM price_records
    UNION ALL SELECT 'vote_records', try_cast(record_json AS JSON) FROM vote_records
)
SELECT table_name, field.key AS field_name,
    CASE WHEN field.type = 'VARCHAR' THEN 'string'
         WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(field.type) END AS value_kind,
    count(*) AS row_count
FROM (FROM records WHERE json_type(record) = 'OBJECT'), json_each(record) AS field
GROUP BY ALL
UNION ALL
SELECT table_name, NULL, 'unreadable', count(*)
FROM records
WHERE json_type(record) IS DISTINCT FROM 'OBJECT'
GROUP BY table_name
