"""Operators that prepare a text corpus for language-model training.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
tables of a data folder.
"""
