"""Operators that prepare text, vectors and URLs for training language models.

Each module holds one operator as a function of DataFrames; ``queries``
applies them to whole tables.  Nothing outside this package imports it.
"""
