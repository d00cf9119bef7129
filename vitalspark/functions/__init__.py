"""Column-level helpers: null words, strict parsing, hashing, dates and exact rounding."""
