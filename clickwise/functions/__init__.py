"""Column expressions shared by the operators: text cleaning, time buckets, page kinds, JSON fields."""
