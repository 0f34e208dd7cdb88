"""Jobs: each reads a folder of tables (and, for writing jobs, a warehouse root)
and returns a DataFrame."""
