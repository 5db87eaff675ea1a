WITH attributes AS (
    SELECT segment, feature, value, sale_rows
    FROM last_leads
    JOIN feature_values USING (source, row_seq)
    LEFT JOIN buyer_ids USING (customer_id)
    WHERE source = 'past_leads'
),
sizes AS (
    SELECT
        segment,
        count(*) FILTER (feature = 'age') AS customers,
        count(sale_rows) FILTER (feature = 'age') AS buyers,
        buyers / customers AS buy_rate,
        avg(value) FILTER (feature = 'age') AS mean_age,
        avg(value) FILTER (feature = 'site_time') AS mean_site_time,
        avg(value) FILTER (feature = 'vehicles_owned') AS mean_vehicles_owned
    FROM attributes
    GROUP BY segment
),
commonest AS (
    SELECT segment, feature, value
    FROM attributes
    GROUP BY segment, feature, value
    QUALIFY row_number() OVER (PARTITION BY segment, feature ORDER BY count(*) DESC, value) = 1
),
typical AS (
    SELECT
        segment,
        max(label) FILTER (feature = 'campaign_response') AS campaign_response,
        max(label) FILTER (feature = 'gender') AS gender,
        max(label) FILTER (feature = 'relationship_status') AS relationship_status,
        max(label) FILTER (feature = 'job_level') AS job_level,
        max(label) FILTER (feature = 'family_income') AS family_income
    FROM commonest LEFT JOIN label_of USING (feature, value)
    GROUP BY segment
)
SELECT * FROM sizes JOIN typical USING (segment)
