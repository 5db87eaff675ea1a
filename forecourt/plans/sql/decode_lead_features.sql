SELECT
    row_seq,
    customer_id,
    sale_rows,
    segment,
    max(label) FILTER (feature = 'campaign_response') AS campaign_response,
    max(label) FILTER (feature = 'gender') AS gender,
    max(label) FILTER (feature = 'relationship_status') AS relationship_status,
    max(label) FILTER (feature = 'job_level') AS job_level,
    max(label) FILTER (feature = 'family_income') AS family_income
FROM placed_leads
JOIN buyer_ids USING (customer_id)
JOIN feature_values USING (source, row_seq)
LEFT JOIN label_of USING (feature, value)
WHERE source = 'past_leads' AND held_out
GROUP BY ALL
