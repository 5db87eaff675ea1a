SELECT
    source,
    file_name,
    CASE
        WHEN count(line_no) = 0 THEN 'empty'
        WHEN bool_or(is_accepted) THEN 'ok'
        ELSE 'bad_header'
    END AS status,
    count(*) FILTER (is_data) AS data_lines,
    count(*) FILTER (is_kept) AS kept_lines,
    data_lines - kept_lines AS lost_lines
FROM upload_files LEFT JOIN upload_lines USING (source, file_name)
GROUP BY source, file_name
