SELECT
    l.row_seq AS lead_seq,
    customer_id,
    s.row_seq AS sale_seq,
    (epoch_us(booked_at) - epoch_us(captured_at)) // 1000000 AS wait_seconds
FROM lead_keys l JOIN sale_keys s USING (customer_id)
WHERE epoch_us(booked_at) - epoch_us(captured_at) BETWEEN 0 AND 720 * 3600000000
QUALIFY row_number() OVER (PARTITION BY l.row_seq ORDER BY booked_at, s.row_seq) = 1
