SELECT row_seq, customer_id, model, colour, price, segment, sq_distance
FROM placed_sales
WHERE source = 'past_sales'
