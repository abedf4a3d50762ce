SELECT snapshot_date,
    count(DISTINCT source_file) AS file_count,
    count(*) FILTER (status = 'bad') AS bad_lines,
    count(*) FILTER (status = 'valid') AS stored_rows,
    coalesce(sum(price) FILTER (status = 'valid'), 0)::BIGINT AS total_price
FROM $parsed_snapshot_lines
GROUP BY snapshot_date
