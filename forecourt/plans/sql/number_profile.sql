SELECT
    source,
    feature AS column_name,
    count(*) FILTER (is_missing) AS missing_cells,
    count(*) FILTER (value IS NULL) AS bad_cells,
    count(value) FILTER (NOT is_missing) AS number_cells,
    min(value) FILTER (NOT is_missing) AS min_value,
    max(value) FILTER (NOT is_missing) AS max_value,
    avg(value) FILTER (NOT is_missing) AS mean_value,
    stddev_samp(value) FILTER (NOT is_missing) AS std_dev
FROM cells
WHERE source <> 'new_sales' AND NOT is_label
GROUP BY ALL
