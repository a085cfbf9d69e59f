"""Column expressions for the directory's rules, using only built-in Spark functions."""
