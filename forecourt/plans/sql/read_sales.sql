SELECT
    file_name,
    line_no,
    measure_no::INT AS measure_no,
    nullif(fields[1], '') AS customer_id,
    nullif(fields[2], '') AS sale_ref,
    nullif(fields[3], '') AS model,
    nullif(fields[4], '') AS colour,
    IF(measure_no > 0, nullif(header[4 + measure_no], ''), NULL) AS measure_name,
    IF(measure_no > 0, nullif(fields[4 + measure_no], ''), NULL) AS measure_value
FROM (
    SELECT *, unnest(generate_series(least(len(fields) - 4, 1), len(fields) - 4)) AS measure_no
    FROM upload_lines
    WHERE source = 'sale_uploads' AND is_kept
)
