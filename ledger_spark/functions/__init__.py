"""Column expressions for parsing and classifying raw cells, names and links."""
