SELECT row_seq, customer_id, model, colour, price FROM sold_items WHERE source = 'past_sales'
