SELECT
    segment AS sale_segment,
    model,
    colour,
    price,
    count(*) AS sale_rows,
    min(booked_at) AS first_booked,
    max(booked_at) AS last_booked
FROM placed_sales
WHERE source = 'new_sales'
GROUP BY ALL
