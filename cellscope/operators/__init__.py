"""Table operators shared by the analyses: label joins, statistics, grids."""
