WITH versions AS (
    SELECT v.*, captured_at, vector
    FROM lead_vectors v
    JOIN lead_keys USING (source, row_seq)
    JOIN (
        SELECT source, row_seq, list(value ORDER BY feature) AS vector
        FROM feature_values
        GROUP BY ALL
    ) USING (source, row_seq)
    WHERE v.customer_id IS NOT NULL
),
starts AS (
    SELECT customer_id, arg_max(vector, row_seq) AS started_as
    FROM versions
    WHERE source = 'past_leads'
    GROUP BY ALL
)
SELECT
    customer_id,
    source,
    row_seq,
    CASE
        WHEN started_as IS NULL THEN 'inserted'
        WHEN started_as = vector THEN 'unchanged'
        ELSE 'updated'
    END AS outcome,
    versions.* EXCLUDE (customer_id, source, row_seq, captured_at, vector)
FROM versions LEFT JOIN starts USING (customer_id)
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY source = 'new_leads' DESC, captured_at DESC NULLS LAST, row_seq DESC
) = 1
