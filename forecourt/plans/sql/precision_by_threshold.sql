SELECT scorer, threshold, "precision" FROM curve
