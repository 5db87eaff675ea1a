SELECT customer_id, row_seq AS sale_seq, segment AS sale_segment, model, colour, price
FROM last_sales
WHERE source = 'new_sales'
