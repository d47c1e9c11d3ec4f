"""Column expressions. Like Spark's built-in functions, each takes columns or column names and returns a column."""
