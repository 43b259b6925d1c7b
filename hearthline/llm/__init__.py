"""Operators that prepare a text corpus for training language models.

They take DataFrames with an integer ``doc_id`` and a ``text`` column. Other columns never affect the
result, regardless of their names. When an operator adds columns to its input, they overwrite any
existing columns of the same name. Nothing else in the library depends on this package.
"""
