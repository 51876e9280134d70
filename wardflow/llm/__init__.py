"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface (any DataFrame that has
an id column and a text column); ``jobs`` applies the operators to the tables of
a data folder.  Nothing else in the library imports this subpackage.
"""
