SELECT scorer, point, threshold, fpr, recall AS tpr FROM curve
UNION ALL
SELECT DISTINCT scorer, 0, NULL, 0, 0 FROM curve
UNION ALL
SELECT scorer, max(point) + 1, NULL, 1, 1 FROM curve GROUP BY scorer
