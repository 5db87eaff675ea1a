SELECT
    l.row_seq AS lead_seq,
    s.row_seq AS sale_seq,
    l.* EXCLUDE (source, row_seq),
    s.* EXCLUDE (row_seq, customer_id)
FROM encoded_leads l JOIN encoded_sales s ON l.customer_id = s.customer_id
WHERE l.source = 'past_leads'
