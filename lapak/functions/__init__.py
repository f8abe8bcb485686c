"""Column expressions: geometry, defaults, status texts, text matching, ids."""
