SELECT row_seq, model, colour FROM encoded_sales
