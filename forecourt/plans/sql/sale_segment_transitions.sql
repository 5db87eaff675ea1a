SELECT
    from_segment,
    segment AS to_segment,
    count(*) AS moves,
    count(DISTINCT customer_id) AS customers,
    moves / sum(moves) OVER (PARTITION BY from_segment) AS share
FROM (
    SELECT *, lag(segment) OVER (PARTITION BY customer_id ORDER BY row_seq) AS from_segment
    FROM placed_sales
    WHERE source = 'past_sales' AND customer_id IS NOT NULL
)
WHERE from_segment IS NOT NULL
GROUP BY from_segment, segment
