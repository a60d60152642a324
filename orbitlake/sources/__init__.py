"""Data sources and sinks: topics, catalog tables and Parquet directories."""
