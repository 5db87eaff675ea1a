SELECT l.segment AS lead_segment, s.segment AS sale_segment, count(*) AS buyers
FROM last_leads l JOIN last_sales s USING (customer_id)
WHERE l.source = 'new_leads' AND s.source = 'new_sales'
GROUP BY ALL
