"""Operators that prepare text and embedding tables for language-model training.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies every operator to the tables below a data folder.  Nothing else in
the library imports this subpackage.
"""
