"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general ``DataFrame -> DataFrame``
interface; ``jobs`` applies them to the stored tables. Nothing else in the
library imports this package.
"""
