"""Generic DataFrame operators: ordered scans, row indexes, interval splits, greedy chains,
one-to-one greedy assignment, grouped model fits."""
