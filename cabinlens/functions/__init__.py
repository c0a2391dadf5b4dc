"""Column expressions: labels, missing-value tests, rounding, decoding, validation rules."""
