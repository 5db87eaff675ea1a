WITH versions AS (
    SELECT sale_ref, i.*
    FROM sold_items i JOIN all_sales USING (source, row_seq)
    WHERE sale_ref NOT IN ('', 'NA')
),
starts AS (
    FROM versions
    WHERE source = 'past_sales'
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY sale_ref)
)
SELECT
    sale_ref,
    v.source,
    v.row_seq,
    CASE
        WHEN s.row_seq IS NULL THEN 'inserted'
        WHEN (s.customer_id, s.model, s.colour, s.price)
            IS NOT DISTINCT FROM (v.customer_id, v.model, v.colour, v.price) THEN 'unchanged'
        ELSE 'updated'
    END AS outcome,
    v.customer_id,
    v.model,
    v.colour,
    v.price
FROM versions v LEFT JOIN starts s USING (sale_ref)
QUALIFY row_number() OVER (
    PARTITION BY sale_ref
    ORDER BY v.source = 'new_sales' DESC, v.booked_at DESC NULLS LAST, v.row_seq DESC
) = 1
