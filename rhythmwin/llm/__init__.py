"""Operators for preparing text corpora as language-model training data.

Each module holds one operator as plain functions on DataFrames;
``corpus_jobs`` applies them to the tables of a corpus folder.
"""
