"""Batch query plans over a data folder holding ``<table>.parquet`` files.

Each public function takes ``(spark, data_dir)`` plus optional parameters and
returns a DataFrame; constants ending in ``_SQL`` state the same result in
plain SQL over views named after the tables, for testing against another engine.
"""
