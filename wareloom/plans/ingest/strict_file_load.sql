SELECT source_file,
    count(*) FILTER (status = 'skipped') AS skipped_lines,
    count(*) FILTER (status = 'bad') AS bad_lines,
    count(*) FILTER (status = 'valid') AS valid_lines,
    bad_lines = 0 AS accepted,
    CASE WHEN accepted THEN valid_lines ELSE 0 END AS loaded_rows
FROM $parsed_snapshot_lines
GROUP BY source_file
