"""Operators for preparing text for language models: cleaning, deduplication, mixing, tokens."""
