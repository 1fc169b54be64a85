"""Trip queries and end-to-end jobs; each query takes (spark, root) and returns a DataFrame."""
