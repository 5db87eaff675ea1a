SELECT * FROM f_measures
