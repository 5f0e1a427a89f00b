"""Column expressions and row-level cleaning. Nothing in this package triggers a shuffle."""
