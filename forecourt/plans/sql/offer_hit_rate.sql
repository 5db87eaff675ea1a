WITH bought AS (
    SELECT DISTINCT customer_id, model, colour, price
    FROM sold_items SEMI JOIN (FROM last_leads WHERE source = 'new_leads') USING (customer_id)
    WHERE source = 'new_sales'
),
made AS (
    SELECT 'recommend' AS method, * FROM full_offers
    UNION ALL
    SELECT 'recommend_last_item', * FROM short_offers
    UNION ALL
    SELECT 'top_offers', customer_id, model, colour, price FROM ranked_offers
),
judged AS (
    SELECT method, o.customer_id AS offered_to, b.customer_id AS bought_by
    FROM (FROM made SEMI JOIN bought USING (customer_id)) o
    LEFT JOIN bought b
        ON b.customer_id = o.customer_id
        AND b.model IS NOT DISTINCT FROM o.model
        AND b.colour IS NOT DISTINCT FROM o.colour
        AND b.price = o.price
)
SELECT
    method,
    (SELECT count(DISTINCT customer_id) FROM bought) AS customers,
    (SELECT count(*) FROM bought) AS purchases,
    count(offered_to) AS offers,
    count(bought_by) AS hits,
    count(DISTINCT bought_by) AS customers_hit,
    hits / nullif(offers, 0) AS "precision",
    hits / (SELECT nullif(count(*), 0) FROM bought) AS recall
FROM (SELECT unnest(['recommend', 'recommend_last_item', 'top_offers']) AS method)
LEFT JOIN judged USING (method)
GROUP BY method
