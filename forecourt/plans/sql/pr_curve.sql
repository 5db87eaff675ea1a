SELECT scorer, point, threshold, recall, "precision" FROM curve
UNION ALL
SELECT scorer, 0, NULL, 0, "precision" FROM curve WHERE point = 1
