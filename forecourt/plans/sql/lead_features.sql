SELECT * EXCLUDE (source) FROM lead_vectors WHERE source = 'past_leads'
