SELECT
    scorer,
    decile,
    count(*) AS pairs,
    sum(label)::BIGINT AS positives,
    min(score) AS min_score,
    sum(positives) OVER (whole ORDER BY decile) / nullif(sum(positives) OVER whole, 0) AS gain,
    positives / pairs / nullif(sum(positives) OVER whole / sum(pairs) OVER whole, 0) AS lift
FROM (
    SELECT
        *,
        rank() OVER (PARTITION BY scorer ORDER BY score DESC) - 1 AS higher,
        (1 + 10 * higher // count(*) OVER (PARTITION BY scorer))::INT AS decile
    FROM rated
)
GROUP BY scorer, decile
WINDOW whole AS (PARTITION BY scorer)
