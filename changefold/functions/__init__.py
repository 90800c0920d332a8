"""Column-level functions: strict JSON decoding and encoding."""
