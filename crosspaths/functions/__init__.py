"""Column expressions: parsing, time arithmetic and interval predicates."""
