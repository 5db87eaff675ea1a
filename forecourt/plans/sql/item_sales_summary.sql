SELECT
    model,
    colour,
    price,
    count(*) AS sale_rows,
    sum(price) AS revenue,
    count(DISTINCT customer_id) AS buyers
FROM sold_items
WHERE source = 'past_sales'
GROUP BY ALL
