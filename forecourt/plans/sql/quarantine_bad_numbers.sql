SELECT source, row_seq, feature AS column_name, cell FROM cells WHERE value IS NULL
