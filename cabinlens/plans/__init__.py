"""End-to-end jobs over a warehouse folder: each takes (spark, tables_dir) and returns a DataFrame."""
