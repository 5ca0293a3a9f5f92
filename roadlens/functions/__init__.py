"""Column expressions: parsing, keys, hashing and per-row formulas."""
