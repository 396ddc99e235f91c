"""DataFrame operators. Each takes and returns a DataFrame and runs on tables and streams."""
