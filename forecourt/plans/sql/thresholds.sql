SELECT scorer, threshold FROM cut_offs
