SELECT snapshot_date, source_file,
    first_value(source_file) OVER (PARTITION BY snapshot_date, content ORDER BY arrived, source_file) AS original_file,
    len(content) AS line_count
FROM (
    SELECT snapshot_date, source_file, min(arrived_at) AS arrived, list((line_no, line) ORDER BY line_no) AS content
    FROM snapshot_lines
    GROUP BY snapshot_date, source_file
)
QUALIFY source_file <> original_file
