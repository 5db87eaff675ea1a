SELECT
    scorer,
    threshold,
    tp,
    fp,
    "precision",
    recall,
    IF(tp = 0, 0, 2 * "precision" * recall / ("precision" + recall)) AS f1,
    IF(tp = 0, 0, 5 * "precision" * recall / (4 * "precision" + recall)) AS f2
FROM curve
