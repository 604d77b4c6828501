"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package. Operators that add columns overwrite any input
columns with the same name and preserve the rest.
"""
