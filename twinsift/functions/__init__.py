"""Column expressions: tokens, shingles, hashes, signatures and bands of a single text."""
