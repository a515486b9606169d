"""Column expressions for text, money, dates and nulls, using only built-in Spark functions."""
