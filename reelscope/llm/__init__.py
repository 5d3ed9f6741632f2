"""Preparing text corpora for language-model training: search, de-duplication, mixing, tokens and filters.

Operators take and return DataFrames.  ``jobs`` applies them to the tables of a folder.
"""
