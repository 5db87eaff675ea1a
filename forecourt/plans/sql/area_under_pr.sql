SELECT scorer, area_pr FROM areas
