"""Column expressions: text cleaning, fiscal arithmetic, routing rules and exact sums."""
