SELECT * FROM sides WHERE source IN ('past_leads', 'past_sales')
