SELECT lead_seq, label, weight, v.* EXCLUDE (source, row_seq)
FROM (
    SELECT e.* EXCLUDE (row_seq), label, min(row_seq) AS lead_seq, count(*) AS weight
    FROM (SELECT lead_seq AS row_seq, label FROM examples) JOIN encoded_leads e USING (row_seq)
    WHERE source = 'past_leads'
    GROUP BY ALL
)
JOIN lead_vectors v ON v.source = 'past_leads' AND v.row_seq = lead_seq
