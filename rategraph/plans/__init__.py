"""Jobs: each reads the stored tables from a folder and returns the result as a DataFrame."""
