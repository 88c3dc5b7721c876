"""Column expressions that type and clean feed values."""
