SELECT
    make_timestamp(epoch_us(captured_at))::DATE AS capture_day,
    segment,
    count(*) AS lead_rows,
    count(*) FILTER (campaign_response = 10) AS responders,
    avg(sq_distance) AS mean_sq_distance
FROM placed_leads JOIN lead_vectors USING (source, row_seq)
WHERE source = 'new_leads'
GROUP BY ALL
