SELECT
    scorer,
    avg(placement) FILTER (label = 1) AS area_roc,
    sqrt(
        var_samp(placement) FILTER (label = 1) / sum(label)
        + var_samp(placement) FILTER (label = 0) / sum(1 - label)
    ) AS std_error,
    greatest(area_roc - 1.96 * std_error, 0) AS ci_low,
    least(area_roc + 1.96 * std_error, 1) AS ci_high
FROM (
    SELECT
        scorer,
        label,
        IF(
            label = 1,
            (sum(1 - label) OVER upwards - sum(1 - label) OVER tied / 2) / sum(1 - label) OVER whole,
            (sum(label) OVER downwards - sum(label) OVER tied / 2) / sum(label) OVER whole
        ) AS placement
    FROM rated
    WINDOW
        whole AS (PARTITION BY scorer),
        tied AS (PARTITION BY scorer, score),
        upwards AS (PARTITION BY scorer ORDER BY score),
        downwards AS (PARTITION BY scorer ORDER BY score DESC)
)
GROUP BY scorer
HAVING sum(label) >= 2 AND sum(1 - label) >= 2
