"""Readers of the city's tables and export lines, and the CSV report writer."""
