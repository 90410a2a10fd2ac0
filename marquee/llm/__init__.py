"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame. ``queries`` applies
them to the tables of a folder, and ``corpus_pipeline.py`` beside this package chains five of
them. Words are everywhere maximal runs of characters other than ASCII white space.
"""
