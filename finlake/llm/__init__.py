"""Preparing text for language-model training: cleaning, selecting and measuring documents.

Each module holds one operator on DataFrames and the query that applies it to
a folder of tables (`documents`, `benchmark`, `pages`). Nothing else in the
library imports this package.
"""
