SELECT
    scorer,
    CASE
        WHEN score < 0 OR score > 1 THEN -1
        WHEN score = 1 THEN 9
        ELSE floor(10 * score)
    END::INT AS bin,
    count(*) AS pairs,
    sum(label)::BIGINT AS positives,
    avg(score) AS mean_score,
    avg(label) AS buy_rate,
    avg((score - label) ** 2) AS brier
FROM rated
GROUP BY ALL
