"""Reports on sales, stock and activity. Each takes DataFrames and returns a DataFrame."""
