"""Scalar Column functions: cleaning, casting, parsing, normalising, signing."""
