select round, overall_pick, name, movie from draft_board
