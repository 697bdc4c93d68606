"""End-to-end jobs over one dataset folder: each takes (spark, root) and returns a DataFrame."""
