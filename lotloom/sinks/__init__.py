"""Data sinks: restartable Parquet tables, CSV reports, named files and relational databases."""
