"""Data sources and sinks: Parquet tables, text files, the table store and shared working folders."""
