"""Operators for preparing LLM training data. The rest of the package does not depend on them."""
