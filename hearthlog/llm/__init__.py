"""Operators that prepare a text corpus for training a language model.

Row-level operators return their input with additional columns. An output column overwrites any input column of the
same name. All other input columns are preserved, regardless of their names.
"""
