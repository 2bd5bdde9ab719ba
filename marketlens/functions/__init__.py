"""Column expressions that read listing display strings, and their SQL forms."""
