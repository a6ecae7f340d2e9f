"""Operators for preparing text corpora: mixing, de-duplication, scoring, packing and token files.

Every operator takes and returns DataFrames of documents. Nothing else in the
library imports this package.
"""
