"""Column-level helpers: dates, text, numbers and seeded hashes."""
