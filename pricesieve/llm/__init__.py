"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame and returns it with result columns added. Input columns pass through
unless a result column of the same name overwrites them. ``queries`` applies the operators to stored tables.
"""
