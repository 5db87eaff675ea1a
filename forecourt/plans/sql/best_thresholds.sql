SELECT *
FROM f_measures
QUALIFY row_number() OVER (PARTITION BY scorer, beta ORDER BY f_measure DESC, threshold DESC) = 1
