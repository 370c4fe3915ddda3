"""Column expressions: parsers, JSON typing, tokenizers and record schemas."""
