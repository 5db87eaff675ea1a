SELECT
    source,
    feature AS column_name,
    nullif(trimmed, '') AS label_text,
    CASE
        WHEN coalesce(trimmed, '') IN ('', 'NA') THEN 'missing'
        WHEN home IS NOT NULL THEN 'misplaced'
        ELSE 'unknown'
    END AS problem,
    count(*) AS cells,
    count(*) / max(table_rows) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY source, feature) AS table_rows FROM cells)
WHERE source <> 'new_sales' AND is_label AND home IS DISTINCT FROM feature
GROUP BY ALL
