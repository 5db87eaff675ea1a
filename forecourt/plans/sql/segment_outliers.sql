SELECT row_seq, customer_id, segment, sq_distance, cutoff
FROM placed_leads
LEFT JOIN (
    SELECT segment, min(sq_distance) AS cutoff
    FROM (
        FROM placed_leads
        WHERE source = 'past_leads'
        QUALIFY 100 * count(*) OVER (PARTITION BY segment ORDER BY sq_distance)
            >= 99 * count(*) OVER (PARTITION BY segment)
    )
    GROUP BY segment
) USING (segment)
WHERE source = 'new_leads' AND (cutoff IS NULL OR sq_distance > cutoff)
