"""Column expressions: field parsers, ranking metrics and literals."""
