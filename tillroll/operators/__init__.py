"""Relational operators: keys, first-per-key, lookups and data-quality checks."""
