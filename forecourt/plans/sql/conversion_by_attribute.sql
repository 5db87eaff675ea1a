SELECT
    feature,
    value::BIGINT AS code,
    label AS label_text,
    count(*) AS customers,
    count(sale_rows) AS buyers,
    buyers / customers AS buy_rate,
    buy_rate / nullif(sum(buyers) OVER whole / sum(customers) OVER whole, 0) AS lift
FROM last_leads
JOIN feature_values USING (source, row_seq)
LEFT JOIN label_of USING (feature, value)
LEFT JOIN buyer_ids USING (customer_id)
WHERE source = 'past_leads' AND feature IN (SELECT feature FROM lead_labels)
GROUP BY feature, value, label
WINDOW whole AS (PARTITION BY feature)
