"""Operators that prepare text, page and embedding tables as training data."""
