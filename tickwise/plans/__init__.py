"""Jobs over a tables folder: each takes (spark, tables_dir) and returns a DataFrame."""
