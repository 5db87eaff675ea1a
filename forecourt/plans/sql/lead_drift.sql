SELECT
    feature,
    avg(value) FILTER (source = 'past_leads') AS past_mean,
    avg(value) FILTER (source = 'new_leads') AS new_mean,
    max(abs(past_share - new_share)) AS max_gap
FROM (
    SELECT
        *,
        count_if(source = 'past_leads') OVER upwards
            / count_if(source = 'past_leads') OVER whole AS past_share,
        count_if(source = 'new_leads') OVER upwards
            / count_if(source = 'new_leads') OVER whole AS new_share
    FROM feature_values
    WHERE kind = 'lead'
    WINDOW whole AS (PARTITION BY feature), upwards AS (PARTITION BY feature ORDER BY value)
)
GROUP BY feature
HAVING count(DISTINCT source) = 2
