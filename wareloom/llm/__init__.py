"""Operators that turn a corpus of raw documents into training data for language models.

Nothing else in the library depends on this package. An operator that adds columns replaces input columns of the
same names and passes all others through.
"""
