"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Its operators read only the specified input
columns, so other columns may have any name. Document IDs are integers.
"""
