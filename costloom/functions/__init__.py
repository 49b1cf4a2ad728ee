"""Column functions. Like Spark's built-ins, each takes columns or column names and returns a column."""
