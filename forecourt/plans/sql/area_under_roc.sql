SELECT scorer, area_roc FROM areas
