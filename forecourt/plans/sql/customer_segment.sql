SELECT
    customer_id,
    s.row_seq AS sale_seq,
    s.segment AS sale_segment,
    l.row_seq AS lead_seq,
    l.segment AS lead_segment
FROM last_sales s LEFT JOIN (FROM last_leads WHERE source = 'past_leads') l USING (customer_id)
WHERE s.source = 'past_sales'
