"""Column expressions: field extraction, year and number parsing, text normalisation."""
