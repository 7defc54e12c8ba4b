"""Operators that prepare text, vectors and web captures for training language models.

Nothing else in the library imports this package; it may be removed as a whole.
"""
