SELECT l.row_seq AS lead_seq, s.row_seq AS sale_seq, l.* EXCLUDE (source, row_seq)
FROM encoded_leads l JOIN sale_keys s ON l.customer_id = s.customer_id
WHERE l.source = 'past_leads' AND s.source = 'past_sales'
