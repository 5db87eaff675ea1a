SELECT scorer, threshold, recall FROM curve
