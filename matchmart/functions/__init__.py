"""Column expressions that clean and convert scalar values without raising on malformed input."""
