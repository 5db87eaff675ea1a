SELECT source, row_seq, customer_id, segment, sq_distance FROM placed_leads
