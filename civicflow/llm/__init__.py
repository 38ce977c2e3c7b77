"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface; :mod:`queries` applies
them with production settings to a folder of tables.
"""
