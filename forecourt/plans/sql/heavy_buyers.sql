SELECT customer_id, sale_rows, (sum(sale_rows) OVER ())::BIGINT AS total_rows
FROM buyer_ids
QUALIFY sale_rows * 1000 >= total_rows
