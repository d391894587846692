"""Column expressions: value parsing, envelope inspection and timestamp text."""
