-- The label of each code, by the column that it belongs to.
lead_labels(feature, label, code) AS (
    VALUES
        ('campaign_response', 'No', '01'),
        ('campaign_response', 'yes', '10'),
        ('gender', 'Male', '01'),
        ('gender', 'Female', '10'),
        ('relationship_status', 'Single', '001'),
        ('relationship_status', 'Married', '010'),
        ('relationship_status', 'Divorced', '100'),
        ('job_level', 'intern', '00001'),
        ('job_level', 'Entry Level', '00010'),
        ('job_level', 'Manager', '00100'),
        ('job_level', 'Director', '01000'),
        ('job_level', 'Sr. Manager', '10000'),
        ('family_income', 'Less than 25,000', '00000'),
        ('family_income', '25,000 to 34,999', '00001'),
        ('family_income', '35,000 to 49,999', '00010'),
        ('family_income', '50,000 to 74,999', '00100'),
        ('family_income', '75,000 to 99,999', '01000'),
        ('family_income', 'Greater than 100000', '10000')
),
sale_labels(feature, label, code) AS (
    VALUES
        ('model', 'sports', '001'),
        ('model', 'Next Gen', '010'),
        ('model', '200S', '100'),
        ('colour', 'yellow', '000001'),
        ('colour', 'Green', '000010'),
        ('colour', 'Carbon Black', '000100'),
        ('colour', 'red', '001000'),
        ('colour', 'white', '010000'),
        ('colour', 'Blue', '100000')
),
label_of AS (
    SELECT feature, code::DOUBLE AS value, label FROM (FROM lead_labels UNION ALL FROM sale_labels)
),

all_leads AS (
    SELECT 'past_leads' AS source, * FROM past_leads
    UNION ALL BY NAME
    SELECT 'new_leads' AS source, * FROM new_leads
),
-- A resent sale is taken once.
all_sales AS (
    SELECT 'past_sales' AS source, * FROM past_sales
    UNION ALL BY NAME
    SELECT DISTINCT 'new_sales' AS source, * FROM new_sales
),

-- One row for each cell that is to become a feature. A bad cell has a null value.
raw_cells AS (
    SELECT 'lead' AS kind, source, row_seq, feature, cell
    FROM all_leads UNPIVOT INCLUDE NULLS (
        cell FOR feature IN (
            COLUMNS(* EXCLUDE (source, row_seq, customer_id, first_name, middle_name, captured_at))
        )
    )
    UNION ALL
    SELECT 'sale', source, row_seq, feature, cell
    FROM all_sales UNPIVOT INCLUDE NULLS (cell FOR feature IN (model, colour, price))
),
dictionaries AS (
    SELECT 'lead' AS kind, * FROM lead_labels UNION ALL SELECT 'sale', * FROM sale_labels
),
cells AS (
    SELECT
        c.*,
        d.feature AS home,
        coalesce(cell, '') IN ('', 'NA') AS is_missing,
        CASE
            WHEN is_label THEN coalesce(d.code, '0')
            WHEN cell = 'NA' THEN '0'
            ELSE nullif(cell, '')
        END AS encoded,
        CASE
            WHEN is_label THEN coalesce(d.code, '0')::DOUBLE
            WHEN is_missing THEN 0
            WHEN regexp_full_match(trimmed, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(trimmed AS DOUBLE))
                THEN try_cast(trimmed AS DOUBLE) + 0
        END AS value
    FROM (
        SELECT
            *,
            regexp_replace(cell, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed,
            feature IN (SELECT feature FROM dictionaries) AS is_label
        FROM raw_cells
    ) c
    LEFT JOIN dictionaries d ON d.kind = c.kind AND d.label = c.trimmed
),
valid_rows AS (SELECT source, row_seq FROM cells GROUP BY ALL HAVING count(value) = count(*)),
feature_values AS (
    SELECT kind, source, row_seq, feature, value
    FROM cells SEMI JOIN valid_rows USING (source, row_seq)
),

lead_keys AS (
    SELECT
        source,
        row_seq,
        nullif(regexp_replace(COLUMNS('customer_id|first_name|middle_name'), '^NA$', '0'), ''),
        captured_at
    FROM all_leads
),
sale_keys AS (
    SELECT
        source,
        row_seq,
        nullif(regexp_replace(COLUMNS('customer_id|sale_ref'), '^NA$', '0'), ''),
        booked_at
    FROM all_sales
),
buyer_ids AS (
    SELECT customer_id, count(*) AS sale_rows
    FROM sale_keys
    WHERE source = 'past_sales' AND customer_id IS NOT NULL
    GROUP BY ALL
),

encoded_leads AS (
    SELECT * EXCLUDE (captured_at)
    FROM lead_keys
    JOIN (
        FROM (SELECT source, row_seq, feature, encoded FROM cells WHERE kind = 'lead')
        PIVOT (
            first(encoded) FOR feature IN (
                'campaign_response', 'site_time', 'site_visits', 'interest_sports',
                'interest_movies', 'interest_technology', 'interest_finance', 'interest_politics',
                'interest_travel', 'interest_business', 'interest_international', 'age', 'gender',
                'relationship_status', 'family_size', 'job_level', 'family_income', 'vehicles_owned'
            )
        )
    ) USING (source, row_seq)
),
encoded_sales AS (
    SELECT * EXCLUDE (source, booked_at)
    FROM sale_keys
    JOIN (
        FROM (SELECT source, row_seq, feature, encoded FROM cells WHERE source = 'past_sales')
        PIVOT (first(encoded) FOR feature IN ('model', 'colour', 'price'))
    ) USING (source, row_seq)
),
lead_vectors AS (
    SELECT
        source,
        row_seq,
        customer_id,
        coalesce(
            try_cast(
                regexp_replace(
                    COLUMNS(* EXCLUDE (source, row_seq, customer_id, first_name, middle_name)),
                    '[\x00-\x20]', '', 'g'
                ) AS DOUBLE
            ),
            0
        )
    FROM (FROM encoded_leads SEMI JOIN valid_rows USING (source, row_seq))
),
sale_vectors AS (
    FROM (SELECT source, row_seq, feature, value FROM feature_values WHERE kind = 'sale')
    PIVOT (first(value) FOR feature IN ('model', 'colour', 'price'))
),

sides AS (
    SELECT
        source,
        row_seq,
        coalesce(('0x' || left(md5('1:' || split_key), 8))::BIGINT % 100, 0)::INT AS bucket,
        bucket >= 80 AS held_out
    FROM (
        SELECT source, row_seq, customer_id AS split_key FROM lead_keys
        UNION ALL
        SELECT source, row_seq, row_seq::VARCHAR FROM sale_keys
    )
),
preset_values AS (
    SELECT 'lead' AS kind, *
    FROM lead_presets UNPIVOT (centre FOR feature IN (COLUMNS(* EXCLUDE (segment))))
    UNION ALL
    SELECT 'sale', * FROM sale_presets UNPIVOT (centre FOR feature IN (model, colour, price))
),
nearest_presets AS (
    SELECT source, row_seq, segment, sum((value - centre) * (value - centre)) AS sq_distance
    FROM feature_values JOIN preset_values USING (kind, feature)
    GROUP BY source, row_seq, segment
    QUALIFY row_number() OVER (PARTITION BY source, row_seq ORDER BY sq_distance, segment) = 1
),

-- Valid leads and sales with their side and preset segment; a sale is shown as its item.
placed_leads AS (
    SELECT source, row_seq, customer_id, captured_at, held_out, segment, sq_distance
    FROM lead_keys JOIN nearest_presets USING (source, row_seq) JOIN sides USING (source, row_seq)
),
sold_items AS (
    SELECT source, row_seq, customer_id, booked_at, m.label AS model, c.label AS colour, price
    FROM sale_keys
    JOIN sale_vectors v USING (source, row_seq)
    LEFT JOIN label_of m ON m.feature = 'model' AND m.value = v.model
    LEFT JOIN label_of c ON c.feature = 'colour' AND c.value = v.colour
),
placed_sales AS (
    FROM sold_items JOIN nearest_presets USING (source, row_seq) JOIN sides USING (source, row_seq)
),
last_leads AS (
    FROM placed_leads
    WHERE customer_id IS NOT NULL
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY source, customer_id)
),
last_sales AS (
    FROM placed_sales
    WHERE customer_id IS NOT NULL
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY source, customer_id)
),

unconverted AS (
    SELECT min(row_seq) AS lead_seq, * EXCLUDE (source, row_seq)
    FROM (FROM encoded_leads ANTI JOIN buyer_ids USING (customer_id) WHERE source = 'past_leads')
    GROUP BY ALL
),
examples AS (
    SELECT lead_seq, sale_seq, customer_id, label, v.* EXCLUDE (source, row_seq, customer_id)
    FROM (
        SELECT l.row_seq AS lead_seq, s.row_seq AS sale_seq, 1::DOUBLE AS label
        FROM lead_keys l JOIN sale_keys s USING (customer_id)
        WHERE l.source = 'past_leads' AND s.source = 'past_sales'
        UNION ALL
        SELECT lead_seq, NULL, 0 FROM unconverted
    )
    JOIN lead_vectors v ON v.source = 'past_leads' AND v.row_seq = lead_seq
),

links AS (
    SELECT l.segment AS lead_segment, s.segment AS sale_segment, count(*) AS buyers
    FROM last_leads l JOIN last_sales s USING (customer_id)
    WHERE l.source = 'past_leads' AND s.source = 'past_sales'
    GROUP BY ALL
),
catalog_items AS (
    SELECT segment AS sale_segment, model, colour, price, max(row_seq) AS last_seq
    FROM placed_sales
    WHERE source = 'past_sales' AND held_out
    GROUP BY ALL
),
reachable AS (
    SELECT DISTINCT customer_id, sale_segment
    FROM placed_leads JOIN links ON segment = lead_segment
    WHERE source = 'new_leads' AND customer_id IS NOT NULL
),
full_offers AS (
    SELECT DISTINCT customer_id, model, colour, price
    FROM reachable JOIN catalog_items USING (sale_segment)
),
short_offers AS (
    SELECT DISTINCT customer_id, model, colour, price
    FROM reachable
    JOIN (
        FROM catalog_items QUALIFY last_seq = max(last_seq) OVER (PARTITION BY sale_segment)
    ) USING (sale_segment)
),
ranked_offers AS (
    SELECT customer_id, place, segment AS lead_segment, model, colour, price, buyers
    FROM last_leads
    JOIN (
        SELECT
            l.segment,
            model,
            colour,
            price,
            count(DISTINCT customer_id) AS buyers,
            row_number() OVER (
                PARTITION BY l.segment
                ORDER BY buyers DESC, model NULLS LAST, colour NULLS LAST, price
            )::INT AS place
        FROM last_leads l JOIN sold_items s USING (customer_id)
        WHERE l.source = 'past_leads' AND s.source = 'past_sales'
        GROUP BY l.segment, model, colour, price
    ) USING (segment)
    WHERE source = 'new_leads' AND place <= 5
),

rated AS (
    SELECT customer_id, scorer, score + 0 AS score, (sale_rows IS NOT NULL)::INT AS label
    FROM (
        SELECT * REPLACE (regexp_replace(customer_id, '^NA$', '0') AS customer_id)
        FROM outside_scores
    )
    LEFT JOIN buyer_ids USING (customer_id)
    WHERE customer_id <> '' AND scorer <> '' AND isfinite(score)
),
cut_offs AS (
    SELECT
        scorer,
        score AS threshold,
        row_number() OVER downwards AS point,
        (sum(sum(label)) OVER downwards)::BIGINT AS tp,
        (sum(sum(1 - label)) OVER downwards)::BIGINT AS fp,
        (sum(sum(label)) OVER (PARTITION BY scorer))::BIGINT AS positives,
        (sum(sum(1 - label)) OVER (PARTITION BY scorer))::BIGINT AS negatives
    FROM rated
    GROUP BY scorer, score
    WINDOW downwards AS (PARTITION BY scorer ORDER BY score DESC)
),
curve AS (
    SELECT
        *,
        tp / (tp + fp) AS "precision",
        coalesce(tp / nullif(positives, 0), 0) AS recall,
        coalesce(fp / nullif(negatives, 0), 0) AS fpr
    FROM cut_offs
),
areas AS (
    SELECT
        scorer,
        positives,
        negatives,
        count(*) AS thresholds,
        sum((recall - recall_before) * ("precision" + precision_before) / 2) AS area_pr,
        sum((fpr - fpr_before) * (recall + recall_before) / 2)
            + (1 - max(fpr)) * (1 + max(recall)) / 2 AS area_roc
    FROM (
        SELECT
            *,
            lag(recall, 1, 0) OVER along AS recall_before,
            lag(fpr, 1, 0) OVER along AS fpr_before,
            coalesce(lag("precision") OVER along, "precision") AS precision_before
        FROM curve
        WINDOW along AS (PARTITION BY scorer ORDER BY point)
    )
    GROUP BY ALL
),
f_measures AS (
    SELECT
        scorer,
        beta,
        threshold,
        tp,
        fp,
        positives - tp AS fn,
        negatives - fp AS tn,
        (1 + beta * beta) * tp / ((1 + beta * beta) * tp + beta * beta * fn + fp) AS f_measure
    FROM (SELECT *, unnest([1, 2]) AS beta FROM cut_offs)
),

-- The non-empty lines of all uploads. A line with broken quoting has null fields.
upload_files AS (
    SELECT 'lead_uploads' AS source, * FROM lead_uploads
    UNION ALL
    SELECT 'sale_uploads', * FROM sale_uploads
),
upload_fields AS (
    SELECT
        source,
        file_name,
        line_no,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            replace(IF(field[1] = '"', field[2:-3], field[:-2]), '""', '"')
            FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),')
        ] END AS fields
    FROM (
        SELECT source, file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (
            SELECT *, regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS lines
            FROM upload_files
        )
    )
    WHERE line <> ''
),
upload_lines AS (
    SELECT
        *,
        first_value(fields) OVER in_file AS header,
        row_number() OVER in_file > 1 AS is_data,
        coalesce(
            CASE source
                WHEN 'sale_uploads' THEN header[1] = 'Customer ID' AND len(header) >= 4
                ELSE header = [
                    'Customer ID', 'First Name', 'Middle Name', 'Campaign Response',
                    'Time Spent on  Company Website', 'No of Visits Made to Company Website',
                    'Sports- Interest', 'Movies & Entertainment - Interest', 'Technology-Interest',
                    'Finance-Interest', 'Politics-Interest', 'Travel-Interest',
                    'Business- Interest', 'International-Interest', 'Age', 'Gender',
                    'Relationship Status', 'Family Size', 'Job Level', 'Family Income(Pounds)',
                    'No of Vehicles Owned'
                ]
            END,
            false
        ) AS is_accepted,
        coalesce(is_accepted AND is_data AND len(fields) = len(header), false) AS is_kept
    FROM upload_fields
    WINDOW in_file AS (PARTITION BY source, file_name ORDER BY line_no)
)
