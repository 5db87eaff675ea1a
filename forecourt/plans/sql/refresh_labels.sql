SELECT
    customer_id,
    IF(is_past, customer_id IN (SELECT customer_id FROM buyer_ids), NULL)::DOUBLE AS label_before,
    coalesce(customer_id IN (SELECT customer_id FROM sale_keys), false)::DOUBLE AS label
FROM (SELECT customer_id, bool_or(source = 'past_leads') AS is_past FROM lead_keys GROUP BY ALL)
WHERE customer_id IS NOT NULL
