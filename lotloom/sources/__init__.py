"""Data sources: Parquet tables, relational databases, parameter tables and folders of files."""
