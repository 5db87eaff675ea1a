SELECT kind, held_out, segment, count(*) AS members, sum(sq_distance) AS cost
FROM (
    SELECT 'lead' AS kind, held_out, segment, sq_distance
    FROM placed_leads l JOIN sale_keys s USING (customer_id)
    WHERE l.source = 'past_leads' AND s.source = 'past_sales'
    UNION ALL
    SELECT 'sale', held_out, segment, sq_distance FROM placed_sales WHERE source = 'past_sales'
)
GROUP BY ALL
