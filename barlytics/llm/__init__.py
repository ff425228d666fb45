"""Operators that prepare a text corpus for training language models.

Each operator takes and returns DataFrames. Output columns overwrite input columns of the same name; all other columns
are preserved, regardless of name. Nothing else in the library depends on this package.
"""
