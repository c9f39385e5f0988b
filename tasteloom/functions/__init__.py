"""Column expressions: vectors, text fields, dates and ranking keys."""
