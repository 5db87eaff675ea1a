SELECT
    scorer,
    lead_segment,
    sum(label)::BIGINT AS positives,
    sum(1 - label)::BIGINT AS negatives,
    (sum(label * mean_rank) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS area_roc
FROM (
    SELECT
        scorer,
        segment AS lead_segment,
        label,
        rank() OVER (PARTITION BY scorer, segment ORDER BY score)
            + (count(*) OVER (PARTITION BY scorer, segment, score) - 1) / 2 AS mean_rank
    FROM rated LEFT JOIN (FROM last_leads WHERE source = 'past_leads') USING (customer_id)
)
GROUP BY scorer, lead_segment
