"""Intermediate job steps exposed as standalone tables, for debugging why a row was included or filtered out.

Each extract takes ``(spark, data_dir)`` and is followed by the DuckDB reference SQL used in the tests.
"""
