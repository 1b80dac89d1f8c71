"""Operators that prepare text and vector collections for model training.

Each module holds one operator with a general interface: it takes a
DataFrame with an id and a text (or vector) column and returns a DataFrame.
``reports`` applies them to the tables of a source folder.
"""
