"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames of documents, pages,
conversations or archives; `jobs` applies them to the tables of a folder.
Nothing else in the library imports this subpackage.
"""
