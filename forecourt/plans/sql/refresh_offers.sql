WITH later_links AS (
    SELECT DISTINCT lead_segment, sale_segment
    FROM (
        SELECT customer_id, arg_max(segment, source = 'new_leads') AS lead_segment
        FROM last_leads
        GROUP BY ALL
    )
    JOIN (
        SELECT customer_id, arg_max(segment, source = 'new_sales') AS sale_segment
        FROM last_sales
        GROUP BY ALL
    ) USING (customer_id)
),
earlier AS (
    SELECT lead_segment, model, colour, price FROM links JOIN catalog_items USING (sale_segment)
),
later AS (
    SELECT lead_segment, model, colour, price
    FROM later_links JOIN placed_sales ON segment = sale_segment
    WHERE held_out
)
SELECT *, 'kept' AS status FROM (FROM earlier INTERSECT FROM later)
UNION ALL
SELECT *, 'added' FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
