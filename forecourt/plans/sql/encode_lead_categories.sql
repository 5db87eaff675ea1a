SELECT row_seq, campaign_response, gender, relationship_status, job_level, family_income
FROM encoded_leads
WHERE source = 'past_leads'
