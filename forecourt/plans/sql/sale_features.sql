SELECT row_seq, customer_id, model, colour, price
FROM sale_keys JOIN sale_vectors USING (source, row_seq)
WHERE source = 'past_sales'
