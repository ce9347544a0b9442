"""Operators that prepare a text corpus for training language models.

Each operator takes DataFrames and returns one. `queries` applies them to a folder of tables. The
rest of the library does not depend on this package.
"""
