"""Operators for preparing language-model training data.

Every operator takes and returns DataFrames, reads whole tables and whole
texts, and keeps its intermediate tables in the session's shared folder.
``queries`` applies the operators to a data folder of ``<table>.parquet``
files.
"""
