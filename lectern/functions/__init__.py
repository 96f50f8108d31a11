"""Column expressions for parsing counts, dates, names, words and search patterns from strings."""
