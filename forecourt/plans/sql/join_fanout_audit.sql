SELECT
    coalesce(l.lead_rows, 0) AS lead_rows,
    coalesce(s.sale_rows, 0) AS sale_rows,
    count(*) AS customers,
    coalesce(sum(l.lead_rows * s.sale_rows), 0)::BIGINT AS joined_rows,
    min(customer_id) AS first_customer_id
FROM (
    SELECT customer_id, count(*) AS lead_rows
    FROM lead_keys
    WHERE source = 'past_leads' AND customer_id IS NOT NULL
    GROUP BY ALL
) l
FULL JOIN buyer_ids s USING (customer_id)
GROUP BY 1, 2
