WITH sizes AS (
    SELECT
        segment,
        count(*) FILTER (source = 'past_leads') AS past_ids,
        count(*) FILTER (source = 'new_leads') AS new_ids
    FROM last_leads
    GROUP BY segment
)
SELECT
    model,
    colour,
    price,
    count(*) AS past_buyers,
    sum(new_ids / past_ids) AS expected_buyers,
    expected_buyers * price AS expected_revenue
FROM last_leads l JOIN sizes USING (segment) JOIN last_sales s USING (customer_id)
WHERE l.source = 'past_leads' AND s.source = 'past_sales'
GROUP BY model, colour, price
